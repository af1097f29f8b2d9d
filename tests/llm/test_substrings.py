import random

import numpy as np
import pyarrow as pa
import pytest

from claimtrail.llm import queries, sql
from claimtrail.llm.substrings import remove_repeated_spans
from claimtrail.llm.suffix_trees import PrefixTable, Subtrees, build_suffix_leaves
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    run_sql,
)
from tests.support import assert_same_rows, collect_sorted_rows

PASSAGE = generate_text(1, 50)


@pytest.fixture(scope="module")
def edited(spark):
    long_text = generate_text(2, 80_000)
    rows = [
        (1, f"before {PASSAGE} after"),
        (2, f"Title\n{PASSAGE.replace(' ', '  ')}\n\nlast\tline "),
        (3, PASSAGE.rpartition(" ")[0] + " other"),
        (4, PASSAGE.upper()),
        (5, f"{generate_text(3, 60)} {generate_text(3, 60)}"),
        (6, generate_text(4, 70)),
        (6, generate_text(4, 70)),
        (7, long_text),
        (8, f"first {long_text} last"),
        (9, PASSAGE),
        (9, PASSAGE),
        (None, PASSAGE),
        *enumerate(EDGE_CASE_TEXTS, 100),
    ]
    result = remove_repeated_spans(documents(spark, rows)).collect()
    assert len(result) == len(rows)
    assert_conflicting_columns_preserved(result)
    return dict(rows), {row.doc_id: row for row in result}


def test_removes_duplicate_spans_from_later_documents_and_preserves_layout(edited):
    _, result = edited
    assert (result[2].text, result[2].n_words, result[2].n_removed) == (
        "Title\nlast\tline ",
        53,
        50,
    )
    assert (result[8].text, result[8].n_removed) == ("first last", 80_000)
    assert result[9].text == ""


def test_keeps_first_occurrences_short_spans_case_variants_self_repeats_and_edge_cases(
    edited,
):
    input_texts, result = edited
    assert all(
        (result[key].text, result[key].n_removed) == (input_texts[key], 0)
        for key in input_texts.keys() - {2, 8, 9}
    )


def test_matches_reference_with_small_groups_long_prefixes_and_skewed_path(spark):
    rng = random.Random(5)
    common_span = "c " * 9
    texts = {
        key: generate_text(key, rng.randrange(60), 3)
        + f" {common_span}" * (key % 3 == 0)
        for key in range(-40, 80)
    }
    result_df = remove_repeated_spans(
        documents(spark, texts.items()), min_words=7, group_suffixes=40
    )
    remaining_words = {
        key: plain.words(text)
        for key, text in collect_sorted_rows(result_df, "doc_id", "text")
    }
    assert remaining_words == plain.remove_duplicate_spans(texts, 7)


def test_skewed_path_is_partitioned_evenly_and_keeps_only_first_occurrence():
    leaves = build_suffix_leaves(
        pa.record_batch(
            {"doc_id": range(900), "start": [0] * 900, "text": [PASSAGE] * 900}
        ),
        50,
    )
    table = PrefixTable({leaves["path"].itemsize: leaves["path"][:1]}, np.array([0]))
    assigned_leaves, groups = table.deal(leaves, 9)
    assert np.bincount(groups).max() < 150
    duplicates = np.concatenate(
        [
            Subtrees(assigned_leaves[groups == group]).repeated_leaves()
            for group in range(9)
        ]
    )
    assert sorted(duplicates["doc_id"]) == list(range(1, 900))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, sql.SUBSTRING_DEDUP_SQL)
    assert_same_rows(
        collect_sorted_rows(queries.substring_dedup(spark, sample_dir)), expected
    )
    assert any(n_removed for _, _, n_removed, _ in expected)
