"""Substring deduplication across documents, using prefix-partitioned suffix trees.

1. Filter out suffixes that cannot be part of a repeat. Equal windows share a minimizer (their minimum half-window
   hash), so a window needs a leaf only if its minimizer occurs in another document. There are no false negatives.
2. Count and extend prefixes until the suffixes of each one fit in a subtree (Mansour et al.,
   "ERA: efficient serial and parallel suffix tree construction for very long strings", 2011).
3. Partition the subtrees into groups that fit in memory and build them there. Leaves under a full-depth node start
   with the same words, and those from later documents are merged into each document's maximal repeats.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    sort_array,
    struct,
    transform,
)

from claimtrail.llm.batches import (
    Columns,
    add_columns,
    count_keys,
    map_groups,
    map_slices,
)
from claimtrail.llm.frames import (
    left_join_as_struct,
    select_id_and_text,
    get_shuffle_partitions,
    text_column,
)
from claimtrail.llm.ragged import Ragged, lengths_to_offsets, concat_ranges, run_offsets
from claimtrail.llm.suffix_trees import (
    PrefixTable,
    Subtrees,
    to_byte_matrix,
    leaf_dtype,
    build_suffix_leaves,
)
from claimtrail.llm.words import TokenizedTexts, reduce_sliding_windows, window_hashes
from claimtrail.relational.lookups import join_lookup
from claimtrail.sources.storage import materialize, materialize_with_cleanup

_PASSAGE_WINDOWS = 1 << 15
_SUBTREES_PER_GROUP = 4
_GROUPS_PER_TASK = 4
_PREFIX_BYTES = (1, 2, 4, 8)


def find_repeated_spans(
    documents: DataFrame, min_words: int = 50, group_suffixes: int = 1 << 19
) -> DataFrame:
    """Return the ``doc_id`` and maximal repeated ``spans`` of each document that contains repeats.

    A span is the word range [``start``, ``end``). It merges overlapping or adjacent windows of ``min_words`` words
    that also occur in a document with a smaller id. A task holds about ``group_suffixes`` suffixes at a time.
    """
    if min_words < 2:
        raise ValueError("A repeat needs at least two words")
    spark = documents.sparkSession

    def compute_spans() -> DataFrame:
        passages = materialize(
            _find_candidate_passages(select_id_and_text(documents).dropna(), min_words)
        )
        (num_suffixes,) = passages.agg(coalesce(F.sum("windows"), lit(0))).first()
        num_groups = max(
            math.ceil(num_suffixes / group_suffixes),
            _GROUPS_PER_TASK * get_shuffle_partitions(documents),
        )
        table = _build_prefix_table(
            passages, min_words, max(group_suffixes // _SUBTREES_PER_GROUP, 1)
        )
        broadcast_table = spark.sparkContext.broadcast(table)

        def partition_leaves(batch: pa.RecordBatch) -> Columns:
            leaves, group_ids = broadcast_table.value.deal(
                build_suffix_leaves(batch, min_words), num_groups
            )
            order = np.argsort(group_ids)
            offsets = run_offsets(group_ids[order])
            return (
                group_ids[order[offsets[:-1]]],
                Ragged(leaves[order], offsets).to_binary(),
            )

        def find_repeated_windows(group: pa.RecordBatch) -> Columns:
            repeats = Subtrees(
                Ragged.of_bytes(group["leaves"]).values.view(leaf_dtype(min_words))
            ).repeated_leaves()
            return repeats["doc_id"].copy(), repeats["position"].copy()

        partitioned_leaves = map_slices(
            passages, partition_leaves, "group long, leaves binary"
        )
        windows = map_groups(
            partitioned_leaves,
            ["group"],
            find_repeated_windows,
            "doc_id long, start int",
        )
        starts = sort_array(collect_list("start"))
        ranges = transform(
            starts,
            lambda start: struct(
                start.alias("start"), (start + min_words).alias("end")
            ),
        )
        return _merge_adjacent_spans(windows, ranges)

    return materialize_with_cleanup(spark, compute_spans)


def remove_repeated_spans(
    documents: DataFrame, min_words: int = 50, group_suffixes: int = 1 << 19
) -> DataFrame:
    """Remove repeated spans from each ``text``, and add the counts ``n_words`` (before removal) and ``n_removed``.

    Each span from `find_repeated_spans` is removed with its trailing whitespace; the rest of the text is unchanged.
    Every row is returned. Null texts stay null, and repeats within a single document are kept. Rows that share a
    ``doc_id`` are treated as copies of one document, and rows with a null ``doc_id`` are excluded from matching.
    """
    joined, struct_col = left_join_as_struct(
        documents,
        find_repeated_spans(documents, min_words, group_suffixes),
        col("doc_id"),
    )
    inputs = text_column(), col(struct_col)["spans"].alias("spans")
    return add_columns(
        joined, _remove_spans, "text string, n_words long, n_removed long", *inputs
    ).drop(struct_col)


def _find_candidate_passages(texts: DataFrame, min_words: int) -> DataFrame:
    """Return passages covering every window that may occur in more than one document."""
    schema = "anchor long, doc_id long, start int, end int"
    runs = materialize(
        map_slices(texts, partial(_find_minimizer_runs, min_words=min_words), schema)
    )
    minimizers = runs.groupBy("anchor").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared")
    )
    shared = join_lookup(runs, minimizers.where("is_shared"), ["anchor"], "left_semi")
    spans = _merge_adjacent_spans(
        shared, sort_array(collect_list(struct("start", "end")))
    ).hint("shuffle_hash")
    extract = partial(_extract_passages, min_words=min_words)
    return map_slices(
        texts.join(spans, "doc_id"),
        extract,
        "doc_id long, start int, windows int, text string",
    )


def _find_minimizer_runs(batch: pa.RecordBatch, min_words: int) -> Columns:
    """Find runs of consecutive windows that share a minimizer (``anchor``), their minimum half-window hash."""
    words = TokenizedTexts(batch["text"])
    half_window = min_words // 2
    starts = words.windows(min_words).values
    minimizers = reduce_sliding_windows(
        window_hashes(words.hashes, half_window),
        min_words - half_window + 1,
        np.minimum,
    )[starts]
    runs = run_offsets(minimizers, words.owners[starts])
    first_word = starts[runs[:-1]]
    rows = words.owners[first_word]
    start = first_word - words.offsets[rows]
    return (
        minimizers[runs[:-1]].view(np.int64),
        batch["doc_id"].take(rows),
        start,
        start + np.diff(runs),
    )


def _merge_adjacent_spans(df: DataFrame, sorted_ranges: Column) -> DataFrame:
    """Merge each document's aggregated ranges into ``spans`` where they overlap or adjoin. Ranges must not nest."""
    ordered = col("ordered")
    opening = F.filter(
        ordered,
        lambda span, i: coalesce(get(ordered, i - 1).end < span.start, lit(True)),
    )
    closing = F.filter(
        ordered,
        lambda span, i: coalesce(span.end < get(ordered, i + 1).start, lit(True)),
    )
    spans = arrays_zip(opening.start.alias("start"), closing.end.alias("end"))
    return (
        df.groupBy("doc_id")
        .agg(sorted_ranges.alias("ordered"))
        .select("doc_id", spans.alias("spans"))
    )


def _flatten_spans(
    spans: pa.Array, limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of each span, clipped to its row's limit. Empty spans are dropped."""
    flat = spans.flatten()
    rows = np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0))
    start = flat.field("start").to_numpy()
    end = np.minimum(flat.field("end").to_numpy(), limits[rows])
    return rows[start < end], start[start < end], end[start < end]


def _extract_passages(batch: pa.RecordBatch, min_words: int) -> Columns:
    """Extract the text covered by each span of windows. Long spans are split to bound the leaves per passage."""
    words = TokenizedTexts(batch["text"])
    rows, span_start, span_end = _flatten_spans(
        batch["spans"], words.counts - min_words + 1
    )
    num_parts = (span_end - span_start - 1) // _PASSAGE_WINDOWS + 1
    rows = np.repeat(rows, num_parts)
    start = (
        np.repeat(span_start, num_parts)
        + concat_ranges(0, num_parts) * _PASSAGE_WINDOWS
    )
    num_windows = np.minimum(np.repeat(span_end, num_parts) - start, _PASSAGE_WINDOWS)
    first_word = words.offsets[rows] + start
    bounds = zip(
        words.starts[first_word], words.ends[first_word + num_windows + min_words - 2]
    )
    texts = pa.array(
        [words.texts.values[begin:end].tobytes() for begin, end in bounds], pa.binary()
    )
    return batch["doc_id"].take(rows), start, num_windows, texts.view(pa.string())


def _build_prefix_table(
    passages: DataFrame, min_words: int, max_subtree_suffixes: int
) -> PrefixTable:
    """Find hot prefixes, which have too many suffixes for one subtree, by repeatedly extending and counting them.

    Only hot prefixes are collected to the driver: at most `_SUBTREES_PER_GROUP` per group for each length.
    """
    table = PrefixTable()
    path_bytes = leaf_dtype(min_words)["path"].itemsize
    for length in (*_PREFIX_BYTES, path_bytes):
        extend = partial(
            _extend_prefixes, min_words=min_words, table=table, length=length
        )
        counts = count_keys(
            passages, extend, "prefix binary, doc_id long", least=["doc_id"]
        )
        hot_rows = sorted(counts.where(col("count") > max_subtree_suffixes).collect())
        prefixes = np.frombuffer(b"".join(row.prefix for row in hot_rows), f"S{length}")
        table = PrefixTable(
            {**table.crowded, length: prefixes},
            np.array([row.doc_id for row in hot_rows], np.int64),
        )
        if not hot_rows:
            break
    return table


def _extend_prefixes(
    batch: pa.RecordBatch, min_words: int, table: PrefixTable, length: int
) -> Columns:
    leaves = build_suffix_leaves(batch, min_words)
    _, pending, _ = table.locate(leaves)
    prefixes = to_byte_matrix(leaves["path"][pending].astype(f"S{length}"))
    return (
        Ragged(prefixes.reshape(-1), np.arange(len(pending) + 1) * length).to_binary(),
        leaves["doc_id"][pending],
    )


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    words = TokenizedTexts(batch["text"])
    texts = words.texts
    rows, start, end = _flatten_spans(batch["spans"], words.counts)
    byte_start = words.starts[words.offsets[rows] + start]
    next_word = np.append(words.starts, len(texts.values))[words.offsets[rows] + end]
    byte_end = np.minimum(next_word, texts.offsets[rows + 1])

    retained = [
        texts.values[begin:stop]
        for begin, stop in zip([0, *byte_end], [*byte_start, len(texts.values)])
    ]
    span_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    deduplicated = Ragged(
        np.concatenate(retained),
        texts.offsets - lengths_to_offsets(byte_end - byte_start)[span_offsets],
    ).to_strings()
    return (
        pc.if_else(batch["text"].is_valid(), deduplicated, None),
        words.counts,
        Ragged(end - start, span_offsets).sums(),
    )
