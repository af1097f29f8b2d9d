"""Removal of boilerplate lines repeated across a site's pages, using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    posexplode,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from claimtrail.llm.frames import (
    left_join_as_struct,
    text_column,
    make_unique_column_name,
)
from claimtrail.relational.lookups import join_lookup
from claimtrail.sources.storage import materialize, materialize_with_cleanup


def _split_lines() -> Column:
    return split(text_column(), "\n")


def _hash_host(host: Column | str) -> Column:
    """Hash the host into a non-null site key, so pages with a null host are treated as one site."""
    return xxhash64(host).alias("site")


def find_boilerplate_lines(
    documents: DataFrame,
    host: Column | str = "source",
    max_ratio: float = 0.01,
    min_pages: int = 3,
) -> DataFrame:
    """Find lines that appear on more than ``max_ratio`` of their site's pages.

    Returns the ``site`` and ``line`` hashes with their ``ratio``. A line is counted once per page and must appear on
    at least ``min_pages`` pages, so that a small site doesn't lose every line. Both counts are partially aggregated
    before the shuffle, so a large site or a common line produces only one row per task.
    """
    site_totals = documents.groupBy(_hash_host(host)).agg(
        count("*").alias("site_pages")
    )
    line_counts = (
        documents.select(
            _hash_host(host), explode(array_distinct(_split_lines())).alias("content")
        )
        .where(col("content").rlike(r"\S"))
        .groupBy("site", xxhash64("content").alias("line"))
        .agg(count("*").alias("pages"))
        .where(col("pages") >= min_pages)
    )
    ratios = join_lookup(line_counts, site_totals, ["site"], "inner").withColumn(
        "ratio", col("pages") / col("site_pages")
    )
    return ratios.where(col("ratio") > max_ratio).select("site", "line", "ratio")


def remove_boilerplate(
    documents: DataFrame,
    host: Column | str = "source",
    max_ratio: float = 0.01,
    min_pages: int = 3,
) -> DataFrame:
    """Remove all occurrences of each site's boilerplate lines from ``text``, and add ``n_lines`` and ``n_dropped``.

    ``host`` may be an expression, such as ``try_parse_url(url, 'HOST')``. Text is split on line feeds, and lines are
    matched exactly against those from `find_boilerplate_lines`. Blank lines and lines at exactly ``max_ratio`` are
    kept. Every row, including duplicates, counts as a page and is returned. Null text stays null and has zero lines;
    text that is entirely boilerplate becomes an empty string.
    """
    # The hash distinguishes rows with null or duplicate IDs, and the ID prevents skew from duplicate texts.
    page_key = struct(
        col("doc_id").alias("id"), xxhash64(host, text_column()).alias("content")
    )

    def find_drop_positions() -> DataFrame:
        boilerplate = materialize(
            find_boilerplate_lines(documents, host, max_ratio, min_pages)
        )
        return (
            documents.select(
                page_key.alias("page"), _hash_host(host), _split_lines().alias("lines")
            )
            .select("page", "site", posexplode("lines").alias("place", "content"))
            .select("page", "site", "place", xxhash64("content").alias("line"))
            .join(boilerplate, ["site", "line"], "left_semi")
            .groupBy("page")
            .agg(collect_set("place").alias("places"))
        )

    joined_df, struct_col = left_join_as_struct(
        documents,
        materialize_with_cleanup(documents.sparkSession, find_drop_positions),
        page_key,
    )
    lines_col = make_unique_column_name(joined_df)
    lines = col(lines_col)
    drop_positions = col(struct_col)["places"]
    clean_lines = transform(
        array_except(sequence(lit(0), array_size(lines) - 1), drop_positions),
        lambda i: lines[i],
    )
    output_cols = {
        "text": when(drop_positions.isNull(), text_column()).otherwise(
            array_join(clean_lines, "\n")
        ),
        "n_lines": coalesce(array_size(lines), lit(0)).cast("long"),
        "n_dropped": coalesce(array_size(drop_positions), lit(0)).cast("long"),
    }
    return (
        joined_df.withColumn(lines_col, _split_lines())
        .withColumns(output_cols)
        .drop(struct_col, lines_col)
    )
