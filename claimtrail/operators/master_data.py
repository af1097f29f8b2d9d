"""Resolve patients and sites to master records across the clinical and billing systems."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    substring,
    when,
)

from claimtrail.functions.rates import total
from claimtrail.functions.text import (
    normalize_identifier,
    normalize_name,
    null_if_empty,
)
from claimtrail.relational.components import (
    connected_components,
    build_shared_identifier_edges,
)
from claimtrail.relational.lookups import join_lookup
from claimtrail.sources.storage import materialize

BILLING, CLINICAL = "billing", "clinical"


def _build_member_columns(side: str, id_col: str) -> list[Column]:
    return [lit(side).alias("side"), col(id_col).alias("member_id")]


def _build_identifier_keys(*key_definitions: list[Column]) -> Column:
    """Build an array with one composite key per identifier type.

    A key is null if any part is null or empty. Parts are length-prefixed to prevent collisions.
    """

    def add_length_prefix(part: Column) -> Column:
        return concat(length(part), lit(":"), null_if_empty(part))

    keys = (
        concat(lit(f"{index}/"), *map(add_length_prefix, parts))
        for index, parts in enumerate(key_definitions)
    )
    return array(*keys).alias("identifiers")


def _union_with_node_ids(clinical: DataFrame, billing: DataFrame) -> DataFrame:
    """Union both systems' records and assign unique ``node`` IDs, since their source IDs may collide."""
    records = billing.unionByName(clinical, allowMissingColumns=True)
    return materialize(records.withColumn("node", monotonically_increasing_id()))


def _build_identifier_edges(
    records: DataFrame, max_frequency: int | None = None
) -> DataFrame:
    node_identifiers = records.select(
        "node", explode("identifiers").alias("identifier")
    ).dropna()
    return build_shared_identifier_edges(node_identifiers, max_frequency)


def _with_master_records(members: DataFrame, **aggregates: Column) -> DataFrame:
    """Add each component's aggregates and master record to its members.

    The master is the billing record with the lowest ID, falling back to the clinical record with the lowest ID.
    """
    members = materialize(members)
    min_billing_id = F.min(when(col("side") == BILLING, col("member_id")))
    masters = members.groupBy("component").agg(
        when(min_billing_id.isNull(), CLINICAL).otherwise(BILLING).alias("master_side"),
        coalesce(min_billing_id, F.min("member_id")).alias("master_id"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    return join_lookup(members, masters, ["component"]).select(
        "side", "member_id", "master_side", "master_id", *aggregates
    )


def build_patient_clusters(
    patients: DataFrame, billing_patients: DataFrame, max_frequency: int = 20
) -> DataFrame:
    """Cluster patient records by shared MRN, SSN, person ID, or birth date and name, and assign master records.

    Identifiers on more than ``max_frequency`` records are ignored as placeholders, such as an all-zero SSN.
    """

    def build_identifiers(mrn_col: str, person_id: Column) -> Column:
        dob_and_name = [
            col("date_of_birth").cast("string"),
            normalize_name("first_name"),
            normalize_name("last_name"),
        ]
        id_keys = (
            [normalize_identifier(mrn_col)],
            [normalize_identifier("ssn")],
            [person_id.cast("string")],
        )
        return _build_identifier_keys(*id_keys, dob_and_name)

    records = _union_with_node_ids(
        patients.select(
            *_build_member_columns(CLINICAL, "patient_id"),
            build_identifiers("mrn", lit(None)),
        ),
        billing_patients.select(
            *_build_member_columns(BILLING, "patient_key"),
            build_identifiers("patient_number", col("person_id")),
        ),
    )
    members = connected_components(
        records.drop("identifiers"), _build_identifier_edges(records, max_frequency)
    )
    return _with_master_records(members, cluster_size=count("*"))


def build_facility_registry(
    facilities: DataFrame,
    locations: DataFrame,
    order_log: DataFrame,
    transactions: DataFrame,
) -> DataFrame:
    """Cluster facilities and billing locations into sites by shared name, address or active mapping."""

    def build_identifiers(*columns: str) -> Column:
        state, name, city, zip_code = map(normalize_name, columns)
        return _build_identifier_keys(
            [state, name], [state, city, substring(zip_code, 1, 5)]
        )

    facility_cols = _build_member_columns(CLINICAL, "facility_id")
    location_cols = _build_member_columns(BILLING, "location_key")
    mapped_to = when(col("mapping_active"), col("mapped_location_key")).alias(
        "mapped_to"
    )
    records = _union_with_node_ids(
        facilities.select(
            *facility_cols,
            build_identifiers("facility_state", "facility_name", "city", "zip_code"),
            mapped_to,
        ),
        locations.select(
            *location_cols,
            build_identifiers(
                "location_state", "location_name", "location_city", "location_zip"
            ),
        ),
    )
    location_nodes = (
        records.where(col("side") == BILLING)
        .select("member_id", "node")
        .toDF("mapped_to", "neighbour")
    )
    mapping_edges = records.join(location_nodes, "mapped_to").select(
        "node", "neighbour"
    )
    edges = _build_identifier_edges(records).unionByName(mapping_edges)
    members = connected_components(records.select("node", "side", "member_id"), edges)

    order_counts = (
        order_log.groupBy("facility_id").count().select(*facility_cols, "count")
    )
    transaction_counts = (
        transactions.groupBy("location_key").count().select(*location_cols, "count")
    )
    return _with_master_records(
        members.join(
            order_counts.unionByName(transaction_counts), ["side", "member_id"], "left"
        ),
        site_size=count("*"),
        site_order_rows=total("count", where=col("side") == CLINICAL),
        site_transaction_rows=total("count", where=col("side") == BILLING),
    )
