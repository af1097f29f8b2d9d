"""Lossless reading and writing of CSV exports.

Files are UTF-8 with a header row. Quotes inside a value are escaped by doubling, an unquoted empty field is null,
and a quoted empty field is an empty string. LF and CRLF line endings may be mixed.

Spark's CSV reader requires the same line separator in all files, and an unclosed quote consumes the rest of a file.
To avoid this, the executors first split each file section into records and then parse each record separately.
"""

import uuid

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    assert_true,
    col,
    concat,
    from_csv,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from claimtrail.sources.storage import materialize
from claimtrail.sources.text_sections import (
    QUOTED_CONTENT_PATTERN,
    WHOLE_FILE_BYTES,
    read_sections,
)

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}
_FIELD_PATTERN = rf'(?>"{QUOTED_CONTENT_PATTERN}"|(?!")[^,\n]*+)'


def write_export(df: DataFrame, folder: str, records_per_file: int = 100_000) -> None:
    """Write ``df`` as CSV to a new folder. Records per file are capped because small files are cheapest to read back."""
    df.write.options(**_CSV_OPTIONS).options(
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=records_per_file,
    ).csv(folder, header=True, encoding="UTF-8")


def read_export(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return the export records that conform to ``schema``, and the file name and raw text of the malformed ones.

    Fails if a file's header doesn't list the schema's columns in order. Files larger than ``whole_file_bytes``
    are split across tasks, which does not affect the result.
    """
    records = materialize(
        _parse_records(read_sections(spark.read, folder, whole_file_bytes), schema)
    )
    return _extract_fields(records.where("is_parsed")), records.where(
        "NOT is_parsed"
    ).select("export_file", "raw_record")


def read_export_strict(
    reader: DataFrameReader | DataStreamReader, path: str, schema: StructType
) -> DataFrame:
    """Read export files in batch or streaming mode, failing the job on an invalid header or a malformed record."""
    parse_check = _assert_condition(
        col("is_parsed"), "There is an unparsable record in "
    )
    return _extract_fields(
        _parse_records(read_sections(reader, path), schema).where(parse_check)
    )


def _extract_fields(records: DataFrame) -> DataFrame:
    """Flatten ``fields`` with a generator to block predicate pushdown, which would reparse the record per filter column."""
    return records.select(inline(array("fields"))).drop("unparsed")


def _assert_condition(condition: Column, error_prefix: str) -> Column:
    return assert_true(condition, concat(lit(error_prefix), "export_file")).isNull()


def _parse_records(sections: DataFrame, schema: StructType) -> DataFrame:
    """Parse sections into records with ``export_file``, ``raw_record``, ``fields`` and ``is_parsed``, skipping empty lines.

    If a line doesn't start a well-formed record with the expected field count, only that line is marked as malformed.
    """
    record_pattern = rf"(?:{_FIELD_PATTERN},){{{len(schema) - 1}}}{_FIELD_PATTERN}"
    header_pattern = (
        r"(?i)\A﻿?"
        + ",".join(rf'"?\Q{name}\E"?' for name in schema.names)
        + r"\r?(\n|\z)"
    )
    raw_records = regexp_extract_all(
        "value", lit(rf"\G({record_pattern}\r?|[^\n]*+)(?:\n|\z)")
    )
    # Spark reads any value equal to nullValue as null, so the default would turn empty strings into nulls.
    options = {
        **_CSV_OPTIONS,
        "nullValue": uuid.uuid4().hex,
        "columnNameOfCorruptRecord": "unparsed",
    }
    parse_schema = StructType([*schema, StructField("unparsed", StringType())])
    raw_record = col("raw_record")
    is_later_section = ~col("starts_file")
    header_check = _assert_condition(
        is_later_section | col("value").rlike(header_pattern),
        "The header doesn't list the declared columns in ",
    )
    return (
        sections.where(header_check)
        .select(
            "export_file",
            "starts_file",
            posexplode(raw_records).alias("place", "piece"),
        )
        .withColumn("raw_record", regexp_replace("piece", r"\r\z", ""))
        .where((is_later_section | (col("place") > 0)) & (raw_record != ""))
        .select(
            "export_file",
            raw_record,
            from_csv(raw_record, parse_schema.toDDL(), options).alias("fields"),
        )
        .withColumn(
            "is_parsed",
            raw_record.rlike(rf"\A{record_pattern}\z")
            & col("fields.unparsed").isNull(),
        )
    )
