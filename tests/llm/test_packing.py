import math
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from claimtrail.llm import queries
from claimtrail.llm.packing import assemble_sequences, pack_documents, place_pieces
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, read_texts
from tests.support import create_df, collect_sorted_rows


def get_contiguous_lengths(pieces) -> dict:
    """Return the total length per key, asserting that its (key, start, length) pieces are contiguous from 0."""
    totals = Counter()
    for key, start, length in sorted(pieces):
        assert start == totals[key] and length > 0
        totals[key] += length
    return dict(totals)


@settings(deadline=None)
@given(st.lists(st.integers(1, 70), max_size=40))
def test_places_each_token_once_in_minimum_number_of_sequences(lengths):
    pieces = list(place_pieces(lengths, 16, 8))
    assert get_contiguous_lengths(
        (piece.document, piece.start, piece.length) for piece in pieces
    ) == dict(enumerate(lengths))
    sequence_lengths = get_contiguous_lengths(
        (piece.sequence, piece.offset, piece.length) for piece in pieces
    )
    assert (
        sorted(sequence_lengths) == list(range(math.ceil(sum(lengths) / 16)))
        and max(sequence_lengths.values(), default=0) <= 16
    )


def test_quadratic_cost_selects_among_sequences_with_capacity():
    def assign_sequences(attention_parity: float) -> list[int]:
        return [
            piece.sequence
            for piece in sorted(place_pieces([7, 4, 4, 2], 10, attention_parity))
        ]

    assert assign_sequences(math.inf) == [0, 1, 1, 0]
    assert assign_sequences(1) == [0, 1, 1, 1]


def test_pieces_reconstruct_documents_regardless_of_partitioning(spark, library_ids):
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, *(generate_text(seed, seed) for seed in range(40))]
        )
    )
    rows = [*texts.items(), (3, texts[3]), (None, "no id")]
    pieces = collect_sorted_rows(
        pack_documents(documents(spark, rows), capacity=64, pool_bytes=30_000)
    )
    assert pieces == collect_sorted_rows(
        pack_documents(
            documents(spark, rows[::-1]).coalesce(1), capacity=64, pool_bytes=30_000
        )
    )

    ids_by_doc = defaultdict(list)
    for doc_id, _, _, token_bytes, *_ in pieces:
        ids_by_doc[doc_id] += np.frombuffer(token_bytes, "<u4").tolist()
    assert ids_by_doc == {
        key: [*library_ids(text), 0] * (2 if key == 3 else 1) for key, text in rows
    }
    sequence_lengths = get_contiguous_lengths(
        (sequence, offset, length) for _, _, length, _, _, sequence, offset in pieces
    )
    assert max(sequence_lengths.values()) == 64 and sum(
        length < 64 for length in sequence_lengths.values()
    ) < 0.2 * len(sequence_lengths)


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    pieces = [(0, 2, [7]), (0, 0, [5, 6]), (1, 0, [1, 2, 3, 4])]
    rows = [
        (sequence, offset, len(ids), np.array(ids, "<u4").tobytes())
        for sequence, offset, ids in pieces
    ]
    sequences_df = assemble_sequences(
        create_df(
            spark, rows, "sequence_id long, offset long, length long, ids binary"
        ),
        6,
        9,
    )
    assert [
        (np.frombuffer(ids, "<u4").tolist(), lengths)
        for _, ids, lengths in collect_sorted_rows(sequences_df)
    ] == [
        ([5, 6, 7, 9, 9, 9], [2, 1]),
        ([1, 2, 3, 4], [4]),
    ]


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(documents(spark, [])).isEmpty()


def test_query_packs_library_token_ids_with_low_padding(spark, sample_dir, library_ids):
    ids_by_doc = {
        key: np.array([*library_ids(text), 0], "<u4")
        for key, text in read_texts(sample_dir).items()
    }
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    assert all(
        row.ids_crc32
        == zlib.crc32(ids_by_doc[row.doc_id][row.start : row.start + row.length])
        for row in pieces
    )
    assert get_contiguous_lengths(row[:3] for row in pieces) == {
        key: len(ids) for key, ids in ids_by_doc.items()
    }
    sequence_lengths = get_contiguous_lengths(
        (row.sequence_id, row.offset, row.length) for row in pieces
    )
    assert max(sequence_lengths.values()) == 1024 and sum(
        sequence_lengths.values()
    ) > 0.995 * 1024 * len(sequence_lengths)
