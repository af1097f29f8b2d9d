"""Helpers for building small source tables and comparing results. All people and records in the tests are synthetic."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimtrail.sources.outputs import Outputs
from claimtrail.sources.schemas import INPUT_SCHEMAS, SCHEMAS
from claimtrail.sources.storage import Folder
from claimtrail.sql_definitions import build_sql_statement


def write_file(path: Path, table: str, rows: Sequence[dict]) -> None:
    """Write source table rows to a Parquet file, filling missing columns with null."""
    assert all(set(row) <= set(INPUT_SCHEMAS[table].names) for row in rows)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[table])), path
    )


def write_tables(folder: Path, **tables: Sequence[dict] | None) -> str:
    """Write all source tables. A table passed as None becomes an empty directory for the test to append files to."""
    for name in SCHEMAS:
        rows = tables.get(name, [])
        if rows is None:
            (folder / f"{name}.parquet").mkdir()
        else:
            write_file(folder / f"{name}.parquet", name, rows)
    return str(folder)


def append_source_file(source_dir: str, table: str, rows: Sequence[dict]) -> None:
    """Atomically add a part file to a source table, so readers never see a partial write."""
    table_dir = Path(source_dir) / f"{table}.parquet"
    write_file(table_dir / "_arriving", table, rows)
    (table_dir / "_arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def run_sql(source_dir: str | Path, statement: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{source_dir}/{name}.parquet").create_view(name)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def create_df(spark: SparkSession, rows: Sequence[tuple], columns: str) -> DataFrame:
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_sorted_rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, selecting only ``columns`` if given."""
    return sort_rows(
        tuple(row) for row in (result.select(*columns) if columns else result).collect()
    )


def read_output_table(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    return Outputs(spark, output_dir).table(name).read()


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value):
        return value is not None, round(value, 6) if isinstance(value, float) else value

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _values_equal(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return type(ours) is type(theirs) and ours == theirs


def assert_matches_sql(
    result: DataFrame, query_name: str, source_dir: str | Path
) -> None:
    columns, expected = run_sql(source_dir, build_sql_statement(query_name))
    assert result.columns == columns, f"{result.columns} instead of {columns}"
    assert_same_rows(collect_sorted_rows(result), expected)


def get_executed_plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


@contextmanager
def inspect_write_plans(inspect: Callable[[str], object]) -> Iterator[None]:
    """Call ``inspect`` with the physical plan of every output or temporary table written inside the block."""
    original_write = DataFrameWriter.parquet

    def inspect_and_write(writer: DataFrameWriter, path: str) -> None:
        inspect(writer._df._jdf.queryExecution().sparkPlan().toString())
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", inspect_and_write)
        yield


@contextmanager
def fail_before_publish(table: str, after_versions: int = 0) -> Iterator[None]:
    """Inject and expect a failure after the job writes rows for ``table`` but before it publishes them."""
    original_publish = Folder.publish
    allowed_versions = iter(range(after_versions))

    def publish_or_fail(folder: Folder, name: str, content: bytes) -> None:
        if folder.path.endswith(f"/{table}") and next(allowed_versions, None) is None:
            raise InterruptedError("stopped by the test")
        original_publish(folder, name, content)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Folder, "publish", publish_or_fail)
        yield


def day(iso_date: str, offset_days: int = 0) -> date:
    return date.fromisoformat(iso_date) + timedelta(days=offset_days)


def moment(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp)


PROCEDURES = {
    "E0601": "CPAP device",
    "L0650": "Back brace",
    "L8680": "Implant electrode",
    "A7030": "Full face mask",
    "A4607": "Connector",
    "A4611": "Ventilator cell",
    "K0669": "Wheelchair seat cushion",
    "99213": "Office visit",
}
VA, MD = 1, 2


def clinic(**tables: Sequence[dict] | None) -> dict[str, Sequence[dict] | None]:
    """Return default tables for two sites and five patients with matching IDs in both systems, merged with ``tables``."""
    sites = {VA: ("North", "VA"), MD: ("South", "MD")}
    active_patient_fields = {
        "is_deceased": "Not Deceased",
        "is_discharged": "No",
        "discharge_reason": "None",
        "source_system": "B",
    }
    active_location_fields = {"region_active": True, "practice_active": True}
    return {
        "facility": [
            {
                "facility_id": key,
                "facility_name": name,
                "facility_state": state,
                "mapped_location_key": key,
            }
            for key, (name, state) in sites.items()
        ],
        "dim_location": [
            {
                "location_key": key,
                "location_name": name,
                "location_state": state,
                **active_location_fields,
            }
            for key, (name, state) in sites.items()
        ],
        "patient": [{"patient_id": key, "mrn": f"M{key}"} for key in range(1, 6)],
        "dim_patient": [
            {
                "patient_key": key,
                "person_id": key,
                "patient_number": f"M{key}",
                **active_patient_fields,
            }
            for key in range(1, 6)
        ],
        "dim_procedure": [
            {
                "procedure_key": key,
                "procedure_code": code,
                "procedure_description": description,
            }
            for key, (code, description) in enumerate(PROCEDURES.items())
        ],
        "code_reference": [make_code_reference(1, "E0601")],
        **tables,
    }


def make_order(
    order_number: str | None, order_date: str | None, patient: int = 1, site: int = VA
) -> dict:
    return {
        "order_number": order_number,
        "order_type": "DMEPOS",
        "order_date": order_date,
        "patient_id": patient,
        "facility_id": site,
    }


def make_claim_line(
    key: int,
    date_of_service: date | None,
    code: str = "E0601",
    patient: int = 1,
    site: int = VA,
    **overrides,
) -> dict:
    return {
        "transaction_id": key,
        "claim_id": f"C{key}",
        "patient_key": patient,
        "location_key": site,
        "procedure_key": list(PROCEDURES).index(code),
        "service_date": date_of_service,
        "transaction_type": "Charge",
        "line_status": "Paid",
        **overrides,
    }


def make_change_event(change_seq: int, change_type: str, row: dict) -> dict:
    event_ts = moment("2025-08-20")
    return {
        "change_seq": change_seq,
        "change_type": change_type,
        "changed_ts": event_ts,
        "received_ts": event_ts,
        **row,
    }


def make_appointment(
    key: int, patient: int, appointment_date: str, category: str, **overrides
) -> dict:
    return {
        "appointment_id": key,
        "patient_key": patient,
        "location_key": VA,
        "appt_date": day(appointment_date),
        "provider_name": f"Provider {key}",
        "encounter_type": "FU",
        "appt_status": "Booked",
        "status_category": category,
        "no_auth_status": True,
        "cancel_reason_key": 1,
        **overrides,
    }


def record(key: int, order_id: str | None = "O1", **overrides) -> dict:
    return {
        "record_id": key,
        "order_id": order_id,
        "patient_id": 1,
        "mrn": "M1",
        "facility_id": VA,
        "provider_id": "P1",
        "order_type": "DMEPOS",
        "dme_category": "CPAP",
        "hcpcs_code": "E0601",
        "order_date": "2025-01-10 09:00:00",
        "order_status": "Placed",
        "quantity": "1",
        "rental_or_purchase": "Rental",
        "auth_required": False,
        "load_ts": moment("2025-01-10 12:00"),
        **overrides,
    }


def make_crosswalk_row(
    key: int, patient: int, account: int, confidence: str = "1.00", **overrides
) -> dict:
    return {
        "crosswalk_id": key,
        "patient_id": patient,
        "clinical_mrn": f"M{patient}",
        "patient_key": account,
        "billing_mrn": f"M{account}",
        "match_method": "Exact_MRN",
        "match_confidence": Decimal(confidence),
        "source_system": "B",
        "is_active": True,
        "created_ts": moment("2024-01-01"),
        "updated_ts": moment("2024-01-01"),
        **overrides,
    }


def make_code_reference(
    key: int, code: str, start: str = "2020-01-01", end: str | None = None, **overrides
) -> dict:
    return {
        "reference_id": key,
        "hcpcs_code": code,
        "code_description": "Listed equipment",
        "dme_category": "CPAP",
        "include_in_analysis": True,
        "effective_date": day(start),
        "expiration_date": end and day(end),
        "created_ts": moment("2020-01-01"),
        **overrides,
    }
