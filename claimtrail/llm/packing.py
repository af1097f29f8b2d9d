"""Pack documents into training sequences with balanced compute cost.

With attention masked to each piece, a piece of ``n`` tokens costs ``n + n * n / attention_parity``. Pieces are
assigned, longest first, to the lowest-cost sequence with enough free space.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from claimtrail.llm.batches import Columns, map_groups, slice_batches
from claimtrail.llm.byte_level import read_tokenizer_definition
from claimtrail.llm.frames import select_id_and_text
from claimtrail.llm.ragged import Ragged, lengths_to_offsets
from claimtrail.llm.tokenizing import SharedTokenizer

_PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Placement(NamedTuple):
    """A span of a document's tokens and its position in a sequence."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


def place_pieces(
    lengths: Sequence[int], capacity: int, attention_parity: float
) -> Iterator[Placement]:
    """Pack documents of the given lengths into the minimum number of sequences.

    A long document first fills dedicated sequences. Its remainder is kept intact if it fits in any sequence,
    and is otherwise split to fill the one with the most free space.
    """
    pieces, n_full = [], 0
    for document, length in enumerate(lengths):
        remainder = length % capacity
        for start in range(0, length - remainder, capacity):
            yield Placement(document, start, capacity, n_full, 0)
            n_full += 1
        if remainder:
            pieces.append((-remainder, document, length - remainder))
    heapq.heapify(pieces)

    # Piece lengths never increase, so a sequence that fits one piece remains a candidate until it is used.
    by_space = [
        (-capacity, 0.0, sequence)
        for sequence in range(n_full, math.ceil(sum(lengths) / capacity))
    ]
    candidates_by_cost = []
    while pieces:
        negative_length, document, start = heapq.heappop(pieces)
        while by_space and by_space[0][0] <= negative_length:
            negative_space, cost, sequence = heapq.heappop(by_space)
            heapq.heappush(candidates_by_cost, (cost, sequence, negative_space))
        if candidates_by_cost:
            cost, sequence, negative_space = heapq.heappop(candidates_by_cost)
        else:
            negative_space, cost, sequence = heapq.heappop(by_space)
        length = -negative_length
        free_space = -negative_space
        yield Placement(
            document, start, min(length, free_space), sequence, capacity - free_space
        )
        if length > free_space:
            heapq.heappush(pieces, (free_space - length, document, start + free_space))
        elif length < free_space:
            heapq.heappush(
                by_space,
                (
                    length - free_space,
                    cost + length + length**2 / attention_parity,
                    sequence,
                ),
            )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 1024,
    end_id: int = 0,
    attention_parity: float = 4096,
    pool_bytes: int = 1 << 22,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and pack the token ids into sequences.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` in the document, its ``ids`` as little-endian
    32-bit integers, the document's ``doc_tokens``, and its ``offset`` in the sequence ``sequence_id``.

    Documents are hash-partitioned by id into pools of about ``pool_bytes`` of text, which are packed independently.
    A pool wastes less than one sequence, and the result doesn't depend on the input's partitioning. Null or empty
    text encodes to just ``end_id``, duplicate rows are all packed, and length ties are broken by ``doc_id``.
    """
    texts = select_id_and_text(documents)
    (total_bytes,) = texts.agg(
        F.sum(coalesce(octet_length("text"), lit(0)) + 16)
    ).first()
    n_pools = math.ceil((total_bytes or 1) / pool_bytes)
    tokenizer = documents.sparkSession.sparkContext.broadcast(
        SharedTokenizer(read_tokenizer_definition(tokenizer_path))
    )

    def pack_pool(pool: pa.RecordBatch) -> Columns:
        pool = pool.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        encoder = tokenizer.value.encoder
        ids = Ragged.stacked(
            [encoder.encode(batch["text"]) for batch in slice_batches([pool])]
        ).ended_with(end_id)
        placements = sorted(
            place_pieces(ids.lengths.tolist(), capacity, attention_parity)
        )
        document, start, length, sequence, offset = np.array(placements).T
        piece_ids = Ragged(
            ids.values.astype("<u4"), lengths_to_offsets(length)
        ).to_binary()
        sequence_id = (pool["pool"][0].as_py() << 32) + sequence
        return (
            pool["doc_id"].take(document),
            start,
            length,
            piece_ids,
            ids.lengths[document],
            sequence_id,
            offset,
        )

    pooled = texts.withColumn(
        "pool", pmod(xxhash64(coalesce("doc_id", xxhash64("text"))), lit(n_pools))
    )
    return map_groups(pooled, ["pool"], pack_pool, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from `pack_documents` into one row per sequence.

    Returns ``sequence_id``, ``ids`` and ``piece_lengths``. The ids are padded to ``capacity``, unless the token
    count is a power of two and so fits a shorter batch.
    """
    ordered = sort_array(collect_list(struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        ordered.alias("pieces"), F.sum("length").alias("tokens")
    )
    padded_length = (
        when(bit_count("tokens") == 1, col("tokens")).otherwise(capacity).cast("int")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return sequences.select(
        "sequence_id",
        rpad(ids, 4 * padded_length, lit(pad_id.to_bytes(4, "little"))).alias("ids"),
        col("pieces.length").alias("piece_lengths"),
    )
