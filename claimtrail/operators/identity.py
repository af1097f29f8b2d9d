"""Patient identity resolution: match each clinical chart to its billing record."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    replace,
    sequence,
    struct,
    zeroifnull,
)

from claimtrail.functions.rules import explode_rows, first_matching_label
from claimtrail.functions.text import normalize_name, joined, null_if_empty
from claimtrail.relational.lookups import semi_join, join_lookup
from claimtrail.relational.ordering import first_per_key, with_row_number
from claimtrail.relational.similarity import edit_distance_join, trigram_join
from claimtrail.sources.storage import materialize

FUZZY_METHOD = "Fuzzy_Match"

# Confidence score for each matching rule, in order of precedence.
CONFIDENCE = {
    "Exact_MRN": Decimal("1.00"),
    "DOB_Name": Decimal("0.80"),
    "SSN": Decimal("0.80"),
    FUZZY_METHOD: Decimal("0.50"),
}


def _normalize_name_or_null(column: Column | str) -> Column:
    return null_if_empty(normalize_name(column))


def normalized_full_name() -> Column:
    """Concatenate the normalized first and last name, returning null if either is missing."""
    return joined(
        _normalize_name_or_null("first_name"), " ", _normalize_name_or_null("last_name")
    )


def _build_exact_match_keys(mrn_column: str) -> dict[str, Column]:
    """Build the join key for each exact matching rule. A key is null where its rule doesn't apply."""
    return {
        "Exact_MRN": _normalize_name_or_null(mrn_column),
        "DOB_Name": joined(
            col("date_of_birth").cast("string"),
            " ",
            _normalize_name_or_null("last_name"),
        ),
        "SSN": null_if_empty(replace(normalize_name("ssn"), lit("-"))),
    }


def _aggregate_candidates(method: str, candidate_count: Column) -> Column:
    """Return an aggregate struct summarizing a rule's match result for a group of billing records."""
    return struct(
        F.min("patient_key").alias("patient_key"),
        lit(method).alias("match_method"),
        lit(CONFIDENCE[method]).cast("decimal(3,2)").alias("match_confidence"),
        candidate_count.alias("candidates"),
    )


def resolve_patients(
    patients: DataFrame, billing_patients: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Match each chart to a billing record using the first successful rule, and assign an outcome.

    The outcome is ``linked`` for a single exact candidate, ``review`` for a fuzzy match or multiple
    candidates, and ``exception`` for none. Billing records are aggregated by identifier before the join, so
    a placeholder value that is common on both sides can't cause a many-to-many join explosion.
    """
    chart_keys = _build_exact_match_keys("mrn")
    charts = patients.withColumns({**chart_keys, "name": normalized_full_name()})
    for method, join_key in _build_exact_match_keys("patient_number").items():
        candidates = billing_patients.groupBy(join_key.alias(method)).agg(
            _aggregate_candidates(method, count("*")).alias(f"by_{method}")
        )
        charts = join_lookup(charts, candidates, [method])
    first_match = coalesce(*(f"by_{method}" for method in chart_keys))
    exact_results = materialize(
        charts.select("patient_id", "date_of_birth", "name", first_match.alias("match"))
    )

    unmatched = exact_results.where(col("match").isNull()).drop("match")
    fuzzy_results = join_lookup(
        unmatched,
        _find_fuzzy_matches(unmatched, billing_patients, max_edits),
        ["date_of_birth", "name"],
    )
    return _with_outcome(
        exact_results.where(col("match").isNotNull())
        .unionByName(fuzzy_results)
        .select("patient_id", "match.*")
    )


def resolve_patients_excluding_pairs(
    excluded_pairs: DataFrame,
    patients: DataFrame,
    billing_patients: DataFrame,
    max_edits: int = 2,
) -> DataFrame:
    """Apply the `resolve_patients` rules to only the charts in ``excluded_pairs``, never matching an excluded pair.

    Billing records are ranked within each identifier. A chart that excludes ``n`` of them needs only the first
    ``n + 1``, so placeholder values can't cause a join explosion here either.
    """
    pair_keys = ["patient_id", "patient_key"]
    rule_keys = ["precedence", "identifier"]
    excluded_pairs = excluded_pairs.select(*pair_keys)
    charts = materialize(
        patients.join(excluded_pairs, "patient_id", "left_semi").withColumn(
            "name", normalized_full_name()
        )
    )
    fuzzy_key = {FUZZY_METHOD: joined(col("date_of_birth").cast("string"), " ", "name")}
    chart_identifiers = _explode_identifiers_by_rule(
        charts, "patient_id", {**_build_exact_match_keys("mrn"), **fuzzy_key}
    )
    billing_names = billing_patients.select(
        "patient_key", "date_of_birth", normalized_full_name().alias("billing_name")
    )
    chart_names = charts.select("date_of_birth", "name").distinct()
    fuzzy_candidates = edit_distance_join(
        chart_names, billing_names, "name", "billing_name", ["date_of_birth"], max_edits
    )
    exact_candidates = semi_join(
        _explode_identifiers_by_rule(
            billing_patients, "patient_key", _build_exact_match_keys("patient_number")
        ),
        chart_identifiers,
        rule_keys,
    )
    candidates = materialize(
        exact_candidates.unionByName(
            _explode_identifiers_by_rule(fuzzy_candidates, "patient_key", fuzzy_key)
        )
    )

    excluded_counts = (
        chart_identifiers.join(excluded_pairs, "patient_id")
        .join(candidates, [*rule_keys, "patient_key"])
        .groupBy("patient_id", *rule_keys)
        .count()
    )
    rules_with_candidates = (
        join_lookup(
            chart_identifiers,
            candidates.groupBy(*rule_keys).agg(count("*").alias("offered")),
            rule_keys,
            "inner",
        )
        .join(excluded_counts, ["patient_id", *rule_keys], "left")
        .withColumn("candidates", col("offered") - zeroifnull("count"))
        .where(col("candidates") > 0)
    )
    eligible_candidates = (
        first_per_key(rules_with_candidates, ["patient_id"], ["precedence"])
        .withColumn("place", explode(sequence(lit(1), zeroifnull("count") + 1)))
        .join(
            with_row_number(candidates, "place", rule_keys, ["patient_key"]),
            [*rule_keys, "place"],
        )
        .join(excluded_pairs, pair_keys, "left_anti")
    )
    method, confidence = (
        lit(list(values))[col("precedence")]
        for values in (CONFIDENCE, CONFIDENCE.values())
    )
    matches = first_per_key(
        eligible_candidates, ["patient_id"], ["patient_key"]
    ).select(
        *pair_keys,
        method.alias("match_method"),
        confidence.cast("decimal(3,2)").alias("match_confidence"),
        "candidates",
    )
    return _with_outcome(
        charts.select("patient_id").join(matches, "patient_id", "left")
    )


def _explode_identifiers_by_rule(
    patients: DataFrame, key_column: str, identifiers: dict[str, Column]
) -> DataFrame:
    """Return one row per patient and applicable rule, with the rule's ``precedence`` and ``identifier``."""
    rule_rows = (
        {"precedence": list(CONFIDENCE).index(method), "identifier": expr}
        for method, expr in identifiers.items()
    )
    return patients.select(key_column, explode_rows(rule_rows)).dropna()


def _with_outcome(matches: DataFrame) -> DataFrame:
    outcome_rules = [
        ("exception", col("candidates") == 0),
        ("review", (col("candidates") > 1) | (col("match_method") == FUZZY_METHOD)),
    ]
    return matches.fillna(0, ["candidates"]).withColumn(
        "outcome", first_matching_label(outcome_rules, "linked")
    )


def _find_fuzzy_matches(
    charts: DataFrame, billing_patients: DataFrame, max_edits: int
) -> DataFrame:
    """Match each distinct birth date and name to billing records by name edit distance, blocking on birth date."""
    billing_names = billing_patients.groupBy(
        "date_of_birth", normalized_full_name().alias("billing_name")
    ).agg(F.min("patient_key").alias("patient_key"), count("*").alias("records"))
    chart_names = charts.select("date_of_birth", "name").distinct()
    return (
        edit_distance_join(
            chart_names,
            billing_names,
            "name",
            "billing_name",
            ["date_of_birth"],
            max_edits,
        )
        .groupBy("date_of_birth", "name")
        .agg(_aggregate_candidates(FUZZY_METHOD, F.sum("records")).alias("match"))
    )


def build_work_queue(
    resolution: DataFrame, outcome: str, patients: DataFrame
) -> DataFrame:
    """Return resolved charts with the given outcome, joined to the patient details needed for manual review."""
    details = patients.select(
        "patient_id", "mrn", "first_name", "last_name", "date_of_birth"
    )
    return resolution.where(col("outcome") == outcome).join(details, "patient_id")


def find_review_candidates(
    charts: DataFrame, billing_patients: DataFrame, min_similarity: float = 0.6
) -> DataFrame:
    """Return all chart and billing record pairs whose full names meet the trigram similarity threshold."""
    return trigram_join(
        charts.select("patient_id", normalized_full_name().alias("name")),
        billing_patients.select(
            "patient_key", normalized_full_name().alias("billing_name")
        ),
        "name",
        "billing_name",
        min_similarity,
    ).select("patient_id", "patient_key", "similarity")
