import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from claimtrail.llm import queries
from claimtrail.llm.token_files import TokenFile, read_token_files, write_token_files
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, read_texts
from tests.support import collect_sorted_rows


def list_sequence_files(output_dir: str) -> list[Path]:
    return sorted(Path(output_dir, "sequences").glob("*.arrow"))


@pytest.mark.usefixtures("many_partitions")
def test_documents_round_trip_in_id_order_using_only_files_in_manifest(
    spark, output_dir, library_ids
):
    rows = [
        (None, "no id"),
        (-5, "twice"),
        (-5, "twice"),
        *enumerate([*EDGE_CASE_TEXTS, *map(generate_text, range(30), range(30))]),
    ]
    write_token_files(documents(spark, rows[::-1]), output_dir, sequence_length=16)
    assert len(list_sequence_files(output_dir)) > 3
    # Simulate a partial file left by a failed task.
    Path(output_dir, "sequences", "00000000-000000-lost.arrow").write_bytes(b"ARROW1")

    expected = [[*library_ids(text), 2] for _, text in rows]
    actual = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in actual] == [key for key, _ in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == expected
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(map(len, expected))
    )


def test_random_access_is_zero_copy_and_only_last_sequence_is_padded(
    spark, output_dir, library_ids
):
    ids = [*library_ids(generate_text(1, 3000)), 2]
    write_token_files(
        documents(spark, [(1, generate_text(1, 3000))]),
        output_dir,
        sequence_length=7,
        pad_id=9,
    )
    (path,) = list_sequence_files(output_dir)
    assert pa.ipc.open_file(path).schema.types[:2] == [
        pa.list_(pa.uint16(), 7),
        pa.list_(pa.bool_(), 7),
    ]

    sequences = TokenFile(str(path))
    allocated_before = pa.total_allocated_bytes()
    middle_ids, mask = sequences[1100]
    assert (middle_ids.tolist(), mask.true_count) == (ids[7700:7707], 7)
    assert (
        not middle_ids.flags.owndata and pa.total_allocated_bytes() <= allocated_before
    )
    padding = -len(ids) % 7
    assert (
        np.concatenate([token_ids for token_ids, _ in sequences]).tolist()
        == ids + [9] * padding
    )
    assert (
        sequences[len(sequences) - 1][1].to_pylist()
        == [True] * (7 - padding) + [False] * padding
    )


def test_writer_rolls_over_full_files_and_uses_32_bits_for_large_ids(spark, output_dir):
    rows = [(key, "a " * 300_000) for key in range(4)]
    write_token_files(
        documents(spark, rows), output_dir, end_id=70_000, file_tokens=1000
    )
    assert len(list_sequence_files(output_dir)) > 1
    actual = [
        (start, ids[-4:])
        for _, start, _, ids in collect_sorted_rows(read_token_files(spark, output_dir))
    ]
    assert actual == [
        (key * 300_002, (70_000).to_bytes(4, "little")) for key in range(4)
    ]


def test_empty_input_writes_no_sequence_files_and_existing_output_is_not_overwritten(
    spark, output_dir
):
    write_token_files(documents(spark, []), output_dir)
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, [(1, "late")]), output_dir)
    assert read_token_files(spark, output_dir).isEmpty() and not list_sequence_files(
        output_dir
    )


def test_query_round_trips_library_token_ids(spark, test_data, library_ids):
    source_dir = str(test_data / "sf0.001")
    ids_by_doc = {
        key: np.array([*library_ids(text), 2], "<u4")
        for key, text in sorted(read_texts(source_dir).items())
    }
    starts = accumulate(map(len, ids_by_doc.values()), initial=0)
    expected = [
        (key, start, len(ids), zlib.crc32(ids))
        for (key, ids), start in zip(ids_by_doc.items(), starts)
    ]
    assert (
        collect_sorted_rows(queries.token_file_round_trip(spark, source_dir))
        == expected
    )
