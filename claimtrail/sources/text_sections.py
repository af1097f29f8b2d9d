"""Read CSV files of any size as sections aligned to record boundaries.

A single line doesn't show whether its newline ends a record or is embedded in a quoted value. However, only an
odd-length run of quotes opens or closes a value, so a newline can be embedded only if the previous such run starts a
field and the next one ends a field. Large files are read in parallel blocks and split at all remaining newlines.
"""

from pyspark.sql import DataFrame, DataFrameReader, Window
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from claimtrail.functions.rules import null_as_false
from claimtrail.sources.storage import materialize

WHOLE_FILE_BYTES = 1 << 26
QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'

_FORWARD, _BACKWARD = 1, -1
_BLOCK_KEYS = ["path", "block"]


def read_sections(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Return one row per section, with ``export_file``, the text as ``value``, and a ``starts_file`` flag.

    Files up to ``whole_file_bytes``, and all files in streaming mode, are read as one section without a shuffle.
    """
    file_name = col("_metadata.file_name").alias("export_file")
    is_large = col("_metadata.file_size") > whole_file_bytes
    files = reader.text(path, wholetext=True)
    section_columns = (file_name, "value", lit(True).alias("starts_file"))
    if files.isStreaming:
        return files.select(*section_columns)
    small_files = files.where(~is_large).select(*section_columns)
    lines = files.sparkSession.read.text(path, lineSep="\n").where(is_large)
    if lines.isEmpty():
        return small_files
    indexed_lines = lines.select(
        file_name,
        "value",
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line"),
    )
    return small_files.unionByName(_merge_continuation_lines(indexed_lines))


def _merge_continuation_lines(lines: DataFrame) -> DataFrame:
    """Append each line that may continue a multiline quoted value to the preceding line."""
    text = col("value")
    has_odd_quote_run = ~text.rlike(rf"\A{QUOTED_CONTENT_PATTERN}\z")
    quote_flags = {
        "opens": when(
            has_odd_quote_run, text.rlike(rf'(\A|,)"{QUOTED_CONTENT_PATTERN}\z')
        ),
        "closes": when(
            has_odd_quote_run, text.rlike(rf'\A{QUOTED_CONTENT_PATTERN}"(,|\r?\z)')
        ),
    }
    flagged_lines = _with_last_non_null(
        _with_last_non_null(
            materialize(lines.withColumns(quote_flags)), "opens", _FORWARD
        ),
        "closes",
        _BACKWARD,
    )
    is_continuation = null_as_false(
        col("last_opens") & coalesce("closes", "last_closes")
    )
    lines_with_start = _with_last_non_null(
        flagged_lines.withColumn("start", when(~is_continuation, col("line"))),
        "start",
        _FORWARD,
    )
    sorted_values = sort_array(collect_list(struct("block", "line", "value")))["value"]
    return (
        lines_with_start.groupBy("export_file", coalesce("start", "last_start"))
        .agg(
            array_join(sorted_values, "\n").alias("value"),
            bool_or(isnull("last_start")).alias("starts_file"),
        )
        .select("export_file", "value", "starts_file")
    )


def _with_last_non_null(lines: DataFrame, column: str, direction: int) -> DataFrame:
    """Add ``last_<column>``, the last non-null value before the current row when scanning the file in ``direction``.

    Each block is its own window partition. The carry-over from preceding blocks is computed on one row per block.
    """
    block_order = col("block") * direction
    line_order = col("line") * direction
    preceding_rows = (Window.unboundedPreceding, -1)
    block_last_values = lines.groupBy(*_BLOCK_KEYS).agg(
        max_by(column, when(isnotnull(column), line_order)).alias("end")
    )
    carry_over = last("end", ignorenulls=True).over(
        Window.partitionBy("path").orderBy(block_order).rowsBetween(*preceding_rows)
    )
    last_in_block = last(column, ignorenulls=True).over(
        Window.partitionBy(*_BLOCK_KEYS)
        .orderBy(line_order)
        .rowsBetween(*preceding_rows)
    )
    lines_with_carry = lines.join(
        block_last_values.select(*_BLOCK_KEYS, carry_over.alias("carry")), _BLOCK_KEYS
    )
    return lines_with_carry.withColumn(
        f"last_{column}", coalesce(last_in_block, "carry")
    ).drop("carry")
