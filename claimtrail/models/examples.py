"""Training and scoring datasets for the classifiers: ids, a ``split``, a ``label`` and feature ``tokens``.

Splits are chronological because a deployed model always scores rows that are newer than its training data.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    levenshtein,
    lit,
    log2,
    regexp_extract_all,
    sort_array,
    struct,
    upper,
    when,
)

from claimtrail.functions.dates import start_of_day
from claimtrail.functions.rules import first_matching_label
from claimtrail.functions.statuses import (
    is_charge,
    is_denied,
    is_manual_mapping,
    is_paid,
    is_window_open,
)
from claimtrail.functions.text import (
    normalize_identifier,
    normalize_code,
    normalize_name,
    null_if_empty,
)
from claimtrail.operators import extracts
from claimtrail.operators.claim_windows import with_first_claim
from claimtrail.operators.feed import current_orders
from claimtrail.relational.lookups import with_membership_flag
from claimtrail.sources.inputs import Sources
from claimtrail.sources.storage import materialize

TRAIN, HOLDOUT = "train", "holdout"


def _build_feature_tokens(**features: Column) -> Column:
    """Build one ``name=value`` token per feature. Null is treated as a separate category."""
    return array(
        *(
            concat_ws("=", lit(name), value.cast("string"))
            for name, value in features.items()
        )
    )


def _extract_distinct_words(text_col: str) -> Column:
    """Return the distinct uppercased words of the full text, or an empty array for null."""
    words = regexp_extract_all(
        upper(coalesce(text_col, lit(""))), lit(r"[\p{L}\p{N}]+"), 0
    )
    return sort_array(array_distinct(words))


def _normalize_identity_fields(mrn_col: str) -> dict[str, Column]:
    return {
        "first_name": normalize_name("first_name"),
        "last_name": normalize_name("last_name"),
        "birth": col("date_of_birth").cast("string"),
        "ssn": normalize_identifier("ssn"),
        "mrn": normalize_identifier(mrn_col),
    }


def _build_agreement_features(field: str) -> dict[str, Column]:
    """Flag whether the two records' values are within edit distance 0, 1 and 3; null if either is missing."""
    distance = levenshtein(
        null_if_empty(col(f"chart.{field}")), null_if_empty(col(f"account.{field}"))
    )
    return {f"{field}_within_{limit}": distance <= limit for limit in (0, 1, 3)}


def build_patient_match_examples(sources: Sources, holdout_from: date) -> DataFrame:
    """Build field agreement features for each mapping whose two records exist, labelled by manual decisions."""
    charts, accounts = (
        df.select(
            key,
            struct(
                *(
                    value.alias(field)
                    for field, value in _normalize_identity_fields(mrn_col).items()
                )
            ).alias(name),
        )
        for df, key, mrn_col, name in (
            (sources.patient, "patient_id", "mrn", "chart"),
            (sources.dim_patient, "patient_key", "patient_number", "account"),
        )
    )
    is_manual = is_manual_mapping()
    splits = [
        (TRAIN, is_manual & (col("created_ts") < start_of_day(holdout_from))),
        (HOLDOUT, is_manual),
    ]
    features = {
        name: flag
        for field in _normalize_identity_fields("mrn")
        for name, flag in _build_agreement_features(field).items()
    }
    return (
        sources.patient_crosswalk.join(charts, "patient_id")
        .join(accounts, "patient_key")
        .select(
            "crosswalk_id",
            "patient_id",
            "patient_key",
            first_matching_label(splits, "unlabelled").alias("split"),
            when(is_manual, col("is_active").cast("int")).alias("label"),
            _build_feature_tokens(**features).alias("tokens"),
        )
    )


def build_order_outcome_examples(
    sources: Sources, report_date: date, holdout_from: date
) -> DataFrame:
    """Build one example per order from features known at order time, labelled once its claim window has closed.

    An order can only match if its MRN exists in billing and billing lists its facility in the same state. The
    outcome also depends on the facility and the product, since some products are billed under excluded codes.
    """
    orders = extracts.distinct_orders(
        sources, report_date, extra_details=["order_name"]
    )
    orders = with_first_claim(
        orders, extracts.aggregate_daily_claims(sources, report_date)
    )
    orders = with_membership_flag(
        orders,
        "mrn_known",
        normalize_code("mrn"),
        sources.dim_patient.select(normalize_code("patient_number")),
    )
    billing_cities = sources.dim_location.select(
        array(upper("location_state"), normalize_name("location_city"))
    )
    orders = with_membership_flag(
        orders,
        "city_known",
        array(upper("facility_state"), normalize_name("city")),
        billing_cities,
    )

    linkable = col("mrn_known") & col("link_key").isNotNull()
    base_tokens = _build_feature_tokens(
        linkable=linkable, city_known=col("city_known"), facility=col("facility_id")
    )
    tokens = when(
        linkable, concat(base_tokens, _extract_distinct_words("order_name"))
    ).otherwise(_build_feature_tokens(linkable=linkable))
    is_open = is_window_open(col("order_day"), report_date)
    return materialize(
        orders.select(
            "order_number",
            "order_day",
            first_matching_label(
                [("open", is_open), (TRAIN, col("order_day") < holdout_from)], HOLDOUT
            ).alias("split"),
            when(~is_open, col("matched").cast("int")).alias("label"),
            tokens.alias("tokens"),
        )
    )


def build_charge_denial_examples(
    sources: Sources, report_date: date, holdout_from: date
) -> DataFrame:
    """Build one example per equipment charge from features known at billing time, labelled 1 if denied, 0 if paid."""
    label = when(is_denied(), 1).when(is_paid(), 0)
    splits = [("open", label.isNull()), (TRAIN, col("service_date") < holdout_from)]
    tokens = _build_feature_tokens(
        code=normalize_code("procedure_code"),
        location=col("location_key"),
        authorization=normalize_code("auth_status"),
        fee_band=floor(log2("total_fee")),
    )
    charges = extracts.equipment_claim_lines(sources, report_date).where(is_charge())
    return charges.select(
        "transaction_id",
        first_matching_label(splits, HOLDOUT).alias("split"),
        label.alias("label"),
        tokens.alias("tokens"),
    )


def build_order_category_examples(sources: Sources, holdout_from: date) -> DataFrame:
    """Build one example per current order from its tokenized product description, labelled with its stored category."""
    orders = current_orders(sources.order_feed).where(
        col("product_description").isNotNull()
    )
    return materialize(
        orders.select(
            "order_id",
            first_matching_label(
                [(TRAIN, col("order_ts") < start_of_day(holdout_from))], HOLDOUT
            ).alias("split"),
            col("dme_category").alias("label"),
            _extract_distinct_words("product_description").alias("tokens"),
        )
    )
