import zlib

import numpy as np
import pyarrow as pa
import pytest

from claimtrail.llm import queries
from claimtrail.llm.classifier import (
    NeighbourModel,
    fit_classifier,
    filter_by_quality_score,
    score_quality,
    compute_term_weights,
)
from claimtrail.llm.vectors import normalize_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    read_table_rows,
)
from tests.support import create_df, collect_sorted_rows


def generate_low_quality_text(seed: int) -> str:
    return generate_text(seed, 80).upper().replace(" ", "$$$ ")


def labels(spark, rows):
    return create_df(spark, rows, "doc_id long, quality int")


def test_score_is_cosine_weighted_mean_of_nearest_neighbour_labels():
    train_texts, texts = (
        [generate_text(seed, 30, 40) for seed in seeds]
        for seeds in (range(20), range(100, 400))
    )
    vectors = normalize_rows(compute_term_weights(pa.array(train_texts)))
    train_labels = np.arange(20) % 2
    expected = []
    for similarities in (
        normalize_rows(compute_term_weights(pa.array(texts))) @ vectors.T
    ):
        neighbour_mask = similarities.round(10) >= np.sort(similarities.round(10))[-3]
        expected.append(
            np.average(
                train_labels[neighbour_mask], weights=similarities[neighbour_mask]
            )
        )
    model = NeighbourModel(np.eye(vectors.shape[1]), vectors, train_labels)
    assert model.scores(pa.array(texts), 3) == pytest.approx(expected)


def test_score_includes_all_neighbours_tied_at_rank_k():
    vectors = normalize_rows(compute_term_weights(pa.array(["same text"] * 4)))
    model = NeighbourModel(np.eye(vectors.shape[1]), vectors, np.array([1, 0, 0, 0]))
    assert model.scores(pa.array(["same text"]), 1) == pytest.approx([0.25])


def test_caps_training_sample_and_handles_edge_case_rows_and_labels(spark):
    rows = [
        (
            doc_id,
            (
                generate_low_quality_text(doc_id)
                if doc_id % 2
                else generate_text(doc_id, 80)
            ),
        )
        for doc_id in range(60)
    ]
    corpus_df = documents(
        spark,
        [
            *rows,
            rows[0],
            (None, generate_text(99, 80)),
            *enumerate(EDGE_CASE_TEXTS, 100),
        ],
    )
    label_rows = [(doc_id, 1 - doc_id % 2) for doc_id in range(40)] + [
        (0, 1),
        (None, 1),
        (50, None),
        (51, 7),
        (100, 1),
        (999, 0),
    ]
    model = fit_classifier(corpus_df, labels(spark, label_rows), max_examples=30)
    assert 29 <= len(model.labels) <= 30

    scores = dict(
        collect_sorted_rows(score_quality(corpus_df, model), "doc_id", "score")
    )
    assert [scores[doc_id] for doc_id in range(60)] == [1, 0] * 30
    assert [scores[doc_id] for doc_id in (100, 101, 102)] == [0, 0, 0] and all(
        0 <= score <= 1 for score in scores.values()
    )
    filtered_df = filter_by_quality_score(corpus_df, model)
    assert filtered_df.columns == corpus_df.columns
    assert_conflicting_columns_preserved(filtered_df.collect())


def test_model_without_labels_gives_nonempty_texts_a_neutral_score(spark):
    model = fit_classifier(documents(spark, []), labels(spark, []))
    assert collect_sorted_rows(
        score_quality(documents(spark, [(1, "a"), (2, "")]), model), "score"
    ) == [(0.0,), (0.5,)]
    assert score_quality(documents(spark, []), model).isEmpty()


def test_quality_query_predicts_held_out_labels_for_both_classes(spark, sample_dir):
    predictions = {
        row.doc_id: row for row in queries.quality_scores(spark, sample_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in predictions.items()
    )
    held_out = [
        row
        for row in read_table_rows(sample_dir, "labels")
        if predictions[row["doc_id"]].held_out
    ]
    for quality in (0, 1):
        is_correct = [
            predictions[row["doc_id"]].predicted == quality
            for row in held_out
            if row["quality"] == quality
        ]
        assert np.mean(is_correct) > 0.9
