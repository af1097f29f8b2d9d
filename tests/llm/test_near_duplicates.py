import numpy as np
import pyarrow as pa
import pytest

from claimtrail.llm import queries
from claimtrail.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from claimtrail.llm.ragged import Ragged, lengths_to_offsets
from claimtrail.llm.sketches import build_shingle_sets, compute_minhash_signatures
from claimtrail.llm.words import splitmix64
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    read_texts,
)
from tests.support import collect_sorted_rows


def compute_expected_rows(texts: dict) -> list[tuple]:
    groups = plain.near_duplicate_groups(texts)
    return [
        (
            doc_id,
            len(plain.get_shingles(texts[doc_id])),
            groups[doc_id],
            doc_id == groups[doc_id],
        )
        for doc_id in sorted(texts)
    ]


def generate_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"n{number}" for number in range(start, stop))


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_minhash_estimates_jaccard_similarity_regardless_of_empty_bins(size):
    hash_sets = [splitmix64(np.arange(size) + trial * size) for trial in range(60)]
    rows = [row for hashes in hash_sets for row in (hashes, hashes[: size * 3 // 4])]
    signatures = compute_minhash_signatures(
        Ragged(np.concatenate(rows), lengths_to_offsets([len(row) for row in rows])),
        200,
    )
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(0.75, abs=0.03)
    assert all(set(signature) <= set(row) for signature, row in zip(signatures, rows))


def test_shingle_set_sizes_match_reference():
    texts = [*EDGE_CASE_TEXTS, "a b c d", "a b c d e", "A b c d e a B c d e"]
    assert build_shingle_sets(pa.array(texts), 5).lengths.tolist() == [
        len(plain.get_shingles(text)) for text in texts
    ]


def test_similarity_threshold_is_inclusive_and_groups_are_transitive(spark):
    texts = {
        1: generate_numbered_words(0, 104),
        2: generate_numbered_words(0, 79),
        3: generate_numbered_words(1000, 1104),
        4: generate_numbered_words(1000, 1078),
        **{
            20 - step: generate_numbered_words(2000 + 10 * step, 2104 + 10 * step)
            for step in range(12)
        },
        30: "Few Words",
        31: "few\n words",
        32: "few words more",
        **dict(enumerate(EDGE_CASE_TEXTS * 2, 100)),
    }
    result = collect_sorted_rows(
        find_near_duplicate_groups(documents(spark, texts.items()))
    )
    assert result == compute_expected_rows(texts)
    assert [row[2] for row in result[:19]] == [1, 1, 3, 4, *[9] * 12, 30, 30, 32]


def test_blockwise_comparison_finds_pairs_missed_by_star_edges_in_large_buckets(spark):
    # A shared passage puts most documents in the same LSH buckets, but only those with the same seed are near-duplicates.
    texts = {
        doc_id: f"{generate_text(0, 120)} {generate_text(1 + doc_id % 12, 25)} end{doc_id}"
        for doc_id in range(36)
    }
    settings = SimilaritySettings(bands=3, band_rows=1, block_shingles=700)
    result = collect_sorted_rows(
        find_near_duplicate_groups(documents(spark, texts.items()), settings)
    )
    assert (
        result == compute_expected_rows(texts)
        and sum(is_representative for *_, is_representative in result) == 12
    )


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "a b"),
        (2, "a b"),
        (None, "a b"),
        (3, None),
        (4, None),
    ]
    deduplicated_rows = drop_near_duplicates(documents(spark, rows)).collect()
    assert_conflicting_columns_preserved(deduplicated_rows)
    assert sorted(row.doc_id or 0 for row in deduplicated_rows) == [0, 1, 1, 3, 4]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_near_duplicates_query_matches_brute_force_groups(spark, sample_dir):
    assert collect_sorted_rows(
        queries.near_duplicates(spark, sample_dir)
    ) == compute_expected_rows(read_texts(sample_dir))
