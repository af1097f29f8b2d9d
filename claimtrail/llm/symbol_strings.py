"""Exact counts and lookups of short strings of integer symbols (n-grams), at any cardinality.

In a DataFrame, a text or string is a binary value with `SYMBOL_BYTES` bytes per symbol. In numpy, equal-length strings
are the rows of a matrix. Hashes are used only to partition and find candidates; equality is checked on the symbols.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, lit, lpad, unhex

from claimtrail.llm.batches import (
    Columns,
    map_groups,
    map_partitions,
    map_slices,
    slice_batches,
)
from claimtrail.llm.frames import get_shuffle_partitions
from claimtrail.llm.ragged import Ragged, run_offsets
from claimtrail.llm.words import splitmix64

SYMBOL_BYTES = 4

_SYMBOL_DTYPE = np.dtype(f">i{SYMBOL_BYTES}")
_PARTIAL_AGG_ROWS = 1 << 19
_BUCKETS_PER_TASK = 4
_SKEW_THRESHOLD = 0.25
_MAX_FILTER_CELLS = 1 << 22
_FILTER_BLOCK_CELLS = 1 << 13
_LOOKUP_BLOCK_SCHEMA = (
    "bucket int, chunk long, strings binary, rows binary, weights binary"
)


def symbol_string(symbol: Column) -> Column:
    """Encode a single symbol as a binary string."""
    return unhex(lpad(F.hex(symbol), 2 * SYMBOL_BYTES, "0"))


def encode(texts: Ragged) -> pa.Array:
    """Encode each row of symbols as a binary value."""
    return Ragged(texts.values.astype(_SYMBOL_DTYPE), texts.offsets).to_binary()


def decode(texts: pa.Array) -> Ragged:
    """Decode each binary value into a row of symbols."""
    data = Ragged.of_bytes(texts)
    return Ragged(
        data.values.view(_SYMBOL_DTYPE).astype(np.int32), data.offsets // SYMBOL_BYTES
    )


def extract_ngrams(texts: Ragged, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and symbols of every n-gram of the given ``length``."""
    text_indices = texts.owners()
    size = max(len(text_indices) - length + 1, 0)
    within_text = text_indices[:size] == text_indices[length - 1 :]
    columns = [
        texts.values[offset : offset + size][within_text] for offset in range(length)
    ]
    return text_indices[:size][within_text], np.array(columns).T


def _hashes(strings: np.ndarray) -> np.ndarray:
    hashes = np.full(len(strings), strings.shape[1], np.int64)
    for column, factor in zip(
        strings.T, splitmix64(np.arange(strings.shape[1])).view(np.int64) | 1
    ):
        hashes += column
        hashes *= factor
    return splitmix64(hashes)


def _sorted_hashes(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the high bits of the strings' hashes in ascending order, and the corresponding string indices."""
    # Pack the indices into the low bits, because numpy's sort is several times faster than argsort.
    index_mask = np.uint64((1 << len(strings).bit_length()) - 1)
    keys = _hashes(strings) & ~index_mask | np.arange(len(strings), dtype=np.uint64)
    keys.sort()
    return keys & ~index_mask, (keys & index_mask).view(np.int64)


def _assign_buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Range-partition hashes into buckets."""
    return ((hashes >> 32) * buckets >> 32).astype(np.min_scalar_type(buckets))


def _serialize_blocks(columns: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Split 32-bit columns into blocks at ``offsets``, stored as byte planes so the high bytes compress well."""
    planes = columns.view(np.uint8).reshape(*columns.shape, 4).transpose(0, 2, 1)
    return [planes[..., start:end].copy().tobytes() for start, end in pairwise(offsets)]


def _deserialize_blocks(blocks: pa.Array, width: int) -> np.ndarray:
    """Deserialize and concatenate blocks into ``width`` columns."""
    planes = np.concatenate(
        [block.reshape(width, 4, -1) for block in Ragged.of_bytes(blocks)], axis=2
    )
    return np.stack(list(planes.transpose(1, 0, 2)), axis=2).view(np.int32)[..., 0]


def _added_up(columns: np.ndarray) -> np.ndarray:
    """Group by string and sum the counts. The first axis holds the symbols followed by the count."""
    *key_cols, count_col = map(str, range(len(columns)))
    table = pa.table(list(columns), [*key_cols, count_col])
    totals = table.group_by(key_cols, use_threads=False).aggregate([(count_col, "sum")])
    return np.array(
        [totals[name].to_numpy() for name in (*key_cols, f"{count_col}_sum")]
    )


def _aggregate_frequent_strings(counts: np.ndarray, min_count: int) -> np.ndarray:
    """Aggregate like `_added_up`, keeping only strings that occur at least ``min_count`` times."""
    hashes, order = _sorted_hashes(counts[:-1].T)
    # A string is at most as frequent as its hash, so only strings with frequent hashes need to be compared.
    by_hash = Ragged(counts[-1][order], run_offsets(hashes))
    totals = _added_up(
        counts.take(
            order[np.repeat(by_hash.sums() >= min_count, by_hash.lengths)], axis=1
        )
    )
    return totals[:, totals[-1] >= min_count]


@dataclass(frozen=True)
class _PrefixPartitioner:
    """Partitions `_pad_strings` output so that one shuffle counts all lengths from ``shortest`` to ``length``.

    Strings are bucketed by their shortest prefix, so all their prefixes can be counted locally. Only a hot prefix,
    one with no symbol above ``last_common``, can skew a bucket. It is shuffled separately, and its strings are
    bucketed by the next longer prefix.
    """

    shortest: int
    length: int
    last_common: int

    def _is_apart(self, columns: np.ndarray, size: int) -> np.ndarray:
        return (columns[:size] <= self.last_common + 1).all(axis=0) & (
            columns[size] > 0
        )

    def to_deal(self, texts: Ragged) -> Iterator[np.ndarray]:
        """Yield the longest string at each text position, then the hot prefixes that are shuffled separately."""
        padded = Ragged(texts.values + 1, texts.offsets)
        for _ in range(self.shortest, self.length):
            padded = padded.ended_with(0)
        columns = extract_ngrams(padded, self.length)[1].T
        yield columns
        for size in range(self.shortest, self.length):
            columns = columns.compress(self._is_apart(columns, size), axis=1)
            yield _pad_strings(columns[:size].T - 1, self.length)

    def keys(self, columns: np.ndarray) -> np.ndarray:
        """Return the prefix used as each string's partition key."""
        keys = columns.copy()
        for size in range(self.shortest, self.length):
            keys[size] *= self._is_apart(columns, size)
        return keys

    def tallies(self, counts: np.ndarray) -> Iterator[np.ndarray]:
        """For each length, yield the prefixes that are counted in this bucket, with their partial counts."""
        for size in range(self.shortest, self.length + 1):
            is_local = counts[size - 1] > 0
            if size < self.length:
                is_local &= ~self._is_apart(counts, size)
            yield counts[[*range(size), -1]].compress(is_local, axis=1)


def count_strings(
    texts: DataFrame,
    length: int,
    min_count: int,
    total_symbols: int,
    min_length: int | None = None,
    symbol_counts: DataFrame | None = None,
) -> DataFrame:
    """Return the ``string`` and ``count`` of each ``length``-gram seen at least ``min_count`` times in ``symbols``.

    Most strings occur once, so they are shuffled in blocks rather than one per row. The number of buckets scales with
    ``total_symbols`` to bound their size, and counts are partially aggregated before the shuffle.

    With ``min_length``, the same shuffle counts all lengths from ``min_length`` to ``length``. ``symbol_counts`` should
    then hold the ``count`` of each ``symbol``, numbered by descending frequency. It reduces skew and changes no counts.
    """
    min_length = min_length or length
    min_buckets = get_shuffle_partitions(texts)
    max_hot_symbol, hot_occurrences = -1, 0
    if symbol_counts is not None:
        # A prefix is at most as frequent as its rarest symbol.
        hot_threshold = _SKEW_THRESHOLD * min(
            _PARTIAL_AGG_ROWS, total_symbols / min_buckets
        )
        hot_stats = symbol_counts.where(col("count") > hot_threshold).agg(
            F.max("symbol"), F.sum("count")
        )
        max_hot_symbol, hot_occurrences = hot_stats.dropna().first() or (
            max_hot_symbol,
            hot_occurrences,
        )
    partitioner = _PrefixPartitioner(min_length, length, max_hot_symbol)
    buckets = max(
        (total_symbols + (length - min_length) * hot_occurrences) // _PARTIAL_AGG_ROWS
        + 1,
        min_buckets,
    )

    def build_blocks(found: list[np.ndarray]) -> Columns:
        columns = np.concatenate(found, axis=1)
        columns = columns.take(_sorted_hashes(columns.T)[1], axis=1)
        runs = run_offsets(*columns)
        counts = np.vstack(
            [columns.take(runs[:-1], axis=1), np.diff(runs)], dtype=np.int32
        )
        bucket_ids = _assign_buckets(_hashes(partitioner.keys(counts[:-1]).T), buckets)
        order = np.argsort(bucket_ids, kind="stable")
        offsets = run_offsets(bucket_ids[order])
        return bucket_ids[order[offsets[:-1]]], _serialize_blocks(
            counts.take(order, axis=1), offsets
        )

    def partition_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = []
        for batch in slice_batches(batches, "symbols"):
            for strings in partitioner.to_deal(decode(batch["symbols"])):
                buffer.append(strings)
                if sum(columns.shape[1] for columns in buffer) >= _PARTIAL_AGG_ROWS:
                    yield build_blocks(buffer)
                    buffer = []
        if buffer:
            yield build_blocks(buffer)

    def merge_counts(group: pa.RecordBatch) -> Columns:
        totals = [
            _aggregate_frequent_strings(counts, min_count)
            for counts in partitioner.tallies(
                _deserialize_blocks(group["block"], length + 1)
            )
        ]
        strings = pa.concat_arrays([_encode_matrix(part[:-1].T - 1) for part in totals])
        return strings, np.concatenate([part[-1] for part in totals])

    blocks = map_partitions(
        texts.select("symbols"), partition_strings, "bucket int, block binary"
    )
    num_tasks = max(math.ceil(buckets / _BUCKETS_PER_TASK), min_buckets)
    return map_groups(
        blocks.repartitionById(num_tasks, col("bucket")),
        ["bucket"],
        merge_counts,
        "string binary, count long",
    )


def _encode_matrix(strings: np.ndarray) -> pa.Array:
    return encode(
        Ragged(strings.ravel(), np.arange(len(strings) + 1) * strings.shape[1])
    )


def _group_by_length(strings: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group binary strings by length, yielding each group's indices and symbol matrix."""
    decoded = decode(strings)
    for length in np.unique(decoded.lengths):
        indices = np.flatnonzero(decoded.lengths == length)
        yield indices, decoded.take(indices).values.reshape(-1, length)


def _bloom_filter_bits(
    hashes: np.ndarray, num_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Bloom filter cell index and bitmask for each hash."""
    bits = np.zeros_like(hashes)
    for shift in (40, 46, 52, 58):
        bits |= np.uint64(1) << (hashes >> shift & 63)
    return (hashes & num_cells - 1).view(np.int64), bits.view(np.int64)


def _pad_strings(strings: np.ndarray, width: int) -> np.ndarray:
    """Pad strings to ``width`` columns so all lengths fit one block. Symbols are incremented to free 0 for padding."""
    columns = np.zeros((width, len(strings)), np.int32)
    columns[: strings.shape[1]] = strings.T + 1
    return columns


def _decode_numeric_blocks(blocks: pa.Array, dtype: type) -> Ragged:
    data = Ragged.of_bytes(blocks)
    return Ragged(data.values.view(dtype), data.offsets // np.dtype(dtype).itemsize)


def _partition_into_blocks(
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, list[bytes], pa.Array]:
    """Combine (bucket ids, padded strings, values) tuples into one string block and one value block per bucket."""
    bucket_ids, columns, values = (
        np.concatenate(parts, axis=-1) for parts in zip(*found)
    )
    order = np.argsort(bucket_ids, kind="stable")
    offsets = run_offsets(bucket_ids[order])
    strings = _serialize_blocks(columns.take(order, axis=1), offsets)
    return (
        bucket_ids[order[offsets[:-1]]],
        strings,
        Ragged(values[order], offsets).to_binary(),
    )


@dataclass(frozen=True)
class _WeightedStrings:
    """Lookup table of distinct, equal-length ``strings`` and their ``weights``."""

    strings: np.ndarray
    weights: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(_hashes(self.strings))

    def find(
        self, strings: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and weights of the ``strings`` that are present in this table."""
        if self._index.is_unique:
            entries = self._index.get_indexer(hashes)
        else:
            entries = (
                pc.index_in(_encode_matrix(strings), _encode_matrix(self.strings))
                .fill_null(-1)
                .to_numpy()
            )
        matches = np.flatnonzero(entries >= 0)
        for stored, queried in zip(self.strings.T, strings.T):
            matches = matches[stored[entries[matches]] == queried[matches]]
        return matches, self.weights[entries[matches]]


@dataclass(frozen=True)
class WeightLookup:
    """The broadcast part of a weight table: its most frequent strings by length (``heads``) and a Bloom filter.

    The filter covers the remaining strings, the tail, which are hash-partitioned into ``buckets``.
    """

    lengths: tuple[int, ...]
    heads: dict[int, _WeightedStrings]
    tail_filter: np.ndarray
    buckets: int

    @property
    def width(self) -> int:
        """The length of the longest string."""
        return max(self.lengths, default=1)

    def weigh(
        self, texts: Ragged, rows: np.ndarray
    ) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
        """Return each text's sum of head weights, and the bucket ids, strings and rows of the tail candidates."""
        sums, candidates = np.zeros(len(texts)), []
        for length in self.lengths:
            text_indices, strings = extract_ngrams(texts, length)
            hashes = _hashes(strings)
            cells, bits = _bloom_filter_bits(hashes, len(self.tail_filter))
            maybe_in_tail = self.tail_filter[cells] & bits == bits
            if length in self.heads:
                matches, weights = self.heads[length].find(strings, hashes)
                sums += np.bincount(text_indices[matches], weights, len(texts))
                maybe_in_tail[matches] = False
            unresolved = np.flatnonzero(maybe_in_tail)
            padded = _pad_strings(strings.T.take(unresolved, axis=1).T, self.width)
            candidates.append(
                (
                    _assign_buckets(hashes[unresolved], self.buckets),
                    padded,
                    rows[text_indices[unresolved]],
                )
            )
        return sums, candidates

    def ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """For each chunk of texts, yield a block of partial sums and one block of tail lookup requests per bucket."""

        def build_blocks(
            head_sums: list[tuple[np.ndarray, ...]], found: list[tuple[np.ndarray, ...]]
        ) -> Iterator[Columns]:
            rows, sums = map(np.concatenate, zip(*head_sums))
            yield _assign_buckets(splitmix64(rows[:1]), self.buckets), rows[:1], [
                None
            ], [rows.tobytes()], [sums.tobytes()]
            if any(len(bucket_ids) for bucket_ids, _, _ in found):
                bucket_ids, strings, row_blocks = _partition_into_blocks(found)
                yield bucket_ids, np.full(
                    len(bucket_ids), rows[0]
                ), strings, row_blocks, [None] * len(bucket_ids)

        head_sums, candidates, size = [], [], 0
        for batch in slice_batches(batches, "symbols"):
            rows = np.array(batch["row"])
            sums, unresolved = self.weigh(decode(batch["symbols"]), rows)
            head_sums.append((rows, sums))
            candidates += unresolved
            size += len(rows) + sum(len(bucket_ids) for bucket_ids, _, _ in unresolved)
            if size >= _PARTIAL_AGG_ROWS:
                yield from build_blocks(head_sums, candidates)
                head_sums, candidates, size = [], [], 0
        if head_sums:
            yield from build_blocks(head_sums, candidates)


def _build_tail_blocks(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int
) -> Iterator[Columns]:
    """Partition the tail's strings and weights into blocks with a null ``chunk``."""
    for batch in batches:
        entries = [
            (
                _assign_buckets(_hashes(strings), buckets),
                _pad_strings(strings, width),
                batch["weight"].to_numpy()[indices],
            )
            for indices, strings in _group_by_length(batch["string"])
        ]
        if entries:
            bucket_ids, strings, weights = _partition_into_blocks(entries)
            yield bucket_ids, [None] * len(bucket_ids), strings, [None] * len(
                bucket_ids
            ), weights


def _resolve_tail_lookups(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[Columns]:
    """Resolve a bucket's lookup requests into per-row sums. Tail blocks must come first; only they stay in memory."""
    columns, weights, tail = [], [], None
    for batch in slice_batches(batches, "strings"):
        if len(entries := batch.filter(batch["chunk"].is_null())):
            columns.append(_deserialize_blocks(entries["strings"], width))
            weights.append(
                _decode_numeric_blocks(entries["weights"], np.float64).values
            )
        if len(head_sums := batch.filter(batch["strings"].is_null())):
            yield head_sums["chunk"], head_sums["rows"], head_sums["weights"]
        if columns and len(requests := batch.filter(batch["weights"].is_null())):
            tail = tail or _WeightedStrings(
                np.concatenate(columns, axis=1).T, np.concatenate(weights)
            )
            strings = _deserialize_blocks(requests["strings"], width).T
            rows = _decode_numeric_blocks(requests["rows"], np.int64)
            matches, matched_weights = tail.find(strings, _hashes(strings))
            hits = Ragged(rows.values[matches], np.searchsorted(matches, rows.offsets))
            runs = run_offsets(hits.values, hits.owners())
            row_sums = hits.values[runs[:-1]], Ragged(matched_weights, runs).sums(
                np.float64
            )
            offsets = np.searchsorted(runs, hits.offsets)
            yield requests["chunk"], *(
                Ragged(values, offsets).to_binary() for values in row_sums
            )


def _sum_weights_by_row(chunk: pa.RecordBatch) -> Columns:
    indices, rows = pd.factorize(_decode_numeric_blocks(chunk["rows"], np.int64).values)
    return rows, np.bincount(
        indices, _decode_numeric_blocks(chunk["weights"], np.float64).values
    )


def sum_weights(texts: DataFrame, weights: DataFrame, head_size: int) -> DataFrame:
    """Return each text's unique ``row`` and the total ``weight`` of all string occurrences in its ``symbols``.

    ``weights`` has one row per ``string``, with its ``count`` and ``weight``. The ``head_size`` most frequent are
    broadcast. Larger tables need more tail lookups, up to one per symbol and length, so lookups are shuffled in
    blocks rather than one per row. They go to the bucket holding their part of the table, and the sums go back to
    their chunk of texts. The number of buckets and chunks scales with the input, so each uses bounded memory.
    """
    lookup, tail = split_weights(weights, head_size)
    broadcast_lookup = texts.sparkSession.sparkContext.broadcast(lookup)
    width = lookup.width
    buckets = lookup.buckets
    requests = map_partitions(
        texts.select("row", "symbols"),
        lambda batches: broadcast_lookup.value.ask(batches),
        _LOOKUP_BLOCK_SCHEMA,
    )
    partition_tail = partial(_build_tail_blocks, width=width, buckets=buckets)
    blocks = requests.union(
        map_partitions(
            tail.select("string", "weight"), partition_tail, _LOOKUP_BLOCK_SCHEMA
        )
    )
    by_bucket = blocks.repartitionById(buckets, col("bucket")).sortWithinPartitions(
        asc_nulls_first("chunk")
    )
    partial_sums = map_partitions(
        by_bucket,
        partial(_resolve_tail_lookups, width=width),
        "chunk long, rows binary, weights binary",
    )
    return map_groups(
        partial_sums, ["chunk"], _sum_weights_by_row, "row long, weight double"
    )


def split_weights(weights: DataFrame, head_size: int) -> tuple[WeightLookup, DataFrame]:
    """Split a table of ``string``, ``count`` and ``weight`` into a lookup to broadcast and a tail to shuffle.

    The lookup holds at most ``head_size`` strings. Its Bloom filter matches every tail string. False positives
    increase as the filter fills, which adds shuffle volume but does not affect the sums.
    """
    num_head_strings = 0
    in_head = lit(True)
    histogram = weights.groupBy("count").agg(F.count("*")).collect()
    for count, size in sorted(histogram, reverse=True):
        if num_head_strings + size > head_size:
            in_head = col("count") > count
            break
        num_head_strings += size
    head = weights.where(in_head).select("string", "weight").toArrow()
    tail = weights.where(~in_head)
    heads = {
        strings.shape[1]: _WeightedStrings(strings, head["weight"].to_numpy()[indices])
        for indices, strings in _group_by_length(head["string"].combine_chunks())
    }
    sizes_in_bytes = weights.select(F.length("string")).distinct().collect()
    lengths = tuple(sorted(size // SYMBOL_BYTES for (size,) in sizes_in_bytes))
    tail_size = sum(size for _, size in histogram) - num_head_strings
    buckets = max(tail_size // _PARTIAL_AGG_ROWS + 1, get_shuffle_partitions(weights))
    return (
        WeightLookup(lengths, heads, _build_bloom_filter(tail, tail_size), buckets),
        tail,
    )


def _build_bloom_filter(strings: DataFrame, size: int) -> np.ndarray:
    num_cells = min(1 << (size // 2).bit_length(), _MAX_FILTER_CELLS)
    block_cells = min(num_cells, _FILTER_BLOCK_CELLS)

    def build_partial_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partial_filter = np.zeros(num_cells, np.int64)
        for batch in batches:
            for _, matrix in _group_by_length(batch["string"]):
                np.bitwise_or.at(
                    partial_filter, *_bloom_filter_bits(_hashes(matrix), num_cells)
                )
        for block_id, block in enumerate(partial_filter.reshape(-1, block_cells)):
            if block.any():
                yield [block_id], [block.tobytes()]

    def merge_blocks(group: pa.RecordBatch) -> Columns:
        return group["block"][:1], [
            np.bitwise_or.reduce(decode_blocks(group["bits"])).tobytes()
        ]

    def decode_blocks(bits: pa.Array) -> np.ndarray:
        return Ragged.of_bytes(bits).values.view(np.int64).reshape(-1, block_cells)

    blocks = np.zeros((num_cells // block_cells, block_cells), np.int64)
    if size:
        schema = "block int, bits binary"
        merged = map_groups(
            map_partitions(strings.select("string"), build_partial_filter, schema),
            ["block"],
            merge_blocks,
            schema,
        ).toArrow()
        blocks[merged["block"].to_numpy()] = decode_blocks(
            merged["bits"].combine_chunks()
        )
    return blocks.ravel()
