import math
import random
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, repeat

from claimtrail.llm import language_model, queries, symbol_strings
from claimtrail.llm.context_trees import BOUNDARY, ContextTree
from claimtrail.llm.language_model import TreeSettings, fit_language_model, score_texts
from claimtrail.llm.ragged import Ragged, lengths_to_offsets
from claimtrail.llm.symbol_strings import SYMBOL_BYTES, count_strings, encode
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, read_texts
from tests.support import create_df, get_executed_plan, collect_sorted_rows


def encode_texts(texts: list[list[int]]) -> Ragged:
    rows = Ragged(
        np.array(sum(texts, []), np.int64),
        lengths_to_offsets([len(text) for text in texts]),
    )
    return rows.started_with(BOUNDARY).ended_with(BOUNDARY)


def symbols_to_bytes(*symbols: int) -> bytes:
    return b"".join(symbol.to_bytes(SYMBOL_BYTES, "big") for symbol in symbols)


def train_context_tree(spark, texts: list[list[int]], depth: int) -> ContextTree:
    counts = np.bincount(sum(texts, [BOUNDARY] * len(texts))).tolist()
    root_rows = [
        (symbols_to_bytes(symbol), count, count / sum(counts))
        for symbol, count in enumerate(counts)
    ]
    tree = ContextTree(
        spark.createDataFrame(
            root_rows, "string binary, count long, probability double"
        )
    )
    symbols_df = spark.createDataFrame(
        pa.table({"symbols": encode(encode_texts(texts))})
    )
    for length in range(2, depth + 2):
        tree = tree.deepened(
            count_strings(symbols_df, length, 5, sum(counts)), min_gain=4, smoothing=1
        )
    return tree


def get_next_symbol_probabilities(tree: ContextTree, history: list[int]) -> list[float]:
    probabilities, backoffs, ngram_probs = collect_tree(tree)
    for length in range(1, len(history) + 2):
        context = symbols_to_bytes(*[BOUNDARY, *history][-length:])
        probabilities = [
            ngram_probs.get(
                context + symbols_to_bytes(symbol),
                parent_prob * backoffs.get(context, 1),
            )
            for symbol, parent_prob in enumerate(probabilities)
        ]
    return probabilities


@cache
def collect_tree(
    tree: ContextTree,
) -> tuple[list[float], dict[bytes, float], dict[bytes, float]]:
    return (
        [row.probability for row in sorted(tree.root.collect())],
        {
            row.context: row.backoff
            for level in tree.levels
            for row in level.retained.collect()
        },
        {
            row.string: row.probability
            for level in tree.levels
            for row in level.predictions().collect()
        },
    )


def test_retains_only_contexts_with_information_gain_over_their_suffix(spark):
    rng = random.Random(1)
    # Whether 3 is followed by 4 or 5 depends on the preceding symbol.
    texts = [
        sum(rng.choices([[1, 3, 4], [2, 3, 5]], k=rng.randrange(1, 40)), [])
        for _ in range(60)
    ]
    tree = train_context_tree(spark, texts, 3)
    assert [level.retained.count() for level in tree.levels] == [6, 2, 0]
    assert (
        get_next_symbol_probabilities(tree, [1, 3])[4]
        > 0.99
        > 0.01
        > get_next_symbol_probabilities(tree, [2, 3])[4]
    )
    assert get_next_symbol_probabilities(tree, [5, 3])[4] == pytest.approx(
        0.5, abs=0.05
    )
    for history in ([], [1], [1, 3], [4, 2, 3], [3, 3, 3]):
        assert (
            sum(get_next_symbol_probabilities(tree, history)) == pytest.approx(1)
            and min(get_next_symbol_probabilities(tree, history)) > 0
        )


def test_weights_have_one_row_per_ngram_without_rejoining_parent_levels(spark):
    rng = random.Random(1)
    # Symbols 6 to 8 never occur, 9 is not part of any frequent n-gram, and some texts are empty.
    texts = [
        sum(rng.choices([[1, 3, 4], [2, 3, 5]], k=rng.randrange(40)), [])
        for _ in range(60)
    ] + [[9], []] * 3
    tree = train_context_tree(spark, texts, 3)
    weights = tree.weights().collect()
    plan = get_executed_plan(tree.weights())
    assert (
        len({row.string for row in weights})
        == len(weights)
        > sum(level.retained.count() for level in tree.levels)
    )
    assert plan.count("Join") == 1 and "Aggregate" not in plan


def test_independent_symbols_produce_root_only_tree(spark):
    rng = random.Random(2)
    tree = train_context_tree(spark, [rng.choices([1, 2, 3], k=3000)], 2)
    assert not any(level.retained.count() for level in tree.levels)


def test_base_scores_match_reference_and_tree_prefers_training_word_order(spark):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(f"The quick brown fox {generate_text(seed, 20, 300)}" for seed in range(200)),
    ]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "the QUICK brown fox",
                "fox brown quick the",
                "unseen W1 äö",
            ]
        )
    )
    model = fit_language_model(documents(spark, enumerate(train_texts)))
    rows = collect_sorted_rows(
        score_texts(
            documents(spark, [*texts.items(), (3, "one"), (None, "one")]), model
        )
    )
    expected = plain.score_with_add_one_smoothing(train_texts, {**texts, None: "one"})
    assert len(rows) == len(texts) + 2
    assert all(
        row[1:4] == pytest.approx(expected[row[0]], rel=1e-12)
        and -math.inf < row[4] < 0
        for row in rows
    )
    (*_, base_score, forward_score), (*_, reversed_score), _ = rows[-3:]
    assert reversed_score < base_score < forward_score - 3


def test_learns_rare_phrase_among_millions_of_tokens(spark):
    filler_df = spark.range(700).select(repeat(lit("la di "), 5000).alias("text"))
    phrases_df = spark.range(6).select(lit("quick brown fox").alias("text"))
    model = fit_language_model(filler_df.union(phrases_df))
    documents_df = documents(spark, [(1, "quick brown fox"), (2, "fox brown quick")])
    (_, forward_score), (_, reversed_score) = collect_sorted_rows(
        score_texts(documents_df, model), "doc_id", "score"
    )
    assert model.train_tokens > 7_000_000 and forward_score > reversed_score + 10


@pytest.mark.parametrize("head_size", [0, 40, 1_000_000])
def test_scores_match_reference_regardless_of_broadcast_size(spark, head_size):
    rng = random.Random(3)
    phrases = [generate_text(seed, 4, 80) for seed in range(60)]
    texts = [
        f"{' '.join(rng.choices(phrases, k=8))} dear {generate_text(seed, 1)} bye"
        for seed in range(330)
    ]
    train_texts = [*EDGE_CASE_TEXTS, *texts[:300]]
    texts = dict(enumerate([*EDGE_CASE_TEXTS, *texts, generate_text(0, 200, 90)]))
    model = fit_language_model(
        documents(spark, enumerate(train_texts)), TreeSettings(head_size=head_size)
    )
    rows = collect_sorted_rows(score_texts(documents(spark, texts.items()), model))
    expected_base_scores = plain.score_with_add_one_smoothing(train_texts, texts)
    assert all(
        row[1:4] == pytest.approx(expected_base_scores[row[0]], rel=1e-12)
        for row in rows
    )
    assert {row[0]: row[4] for row in rows} == pytest.approx(
        plain.score_with_suffix_tree(train_texts, texts), rel=1e-9
    )


def test_rare_ngrams_are_pruned_before_grouping_and_hash_collisions_do_not_affect_counts(
    monkeypatch,
):
    partial_counts = np.array(
        [[1, 2, 3], [1, 2, 2], [2, 1, 6], *([symbol, 9, 4] for symbol in range(1000))],
        np.int32,
    ).T
    original_aggregate = symbol_strings._added_up
    input_sizes = []
    monkeypatch.setattr(
        symbol_strings,
        "_added_up",
        lambda counts: input_sizes.append(counts.shape[1])
        or original_aggregate(counts),
    )
    assert sorted(
        symbol_strings._aggregate_frequent_strings(partial_counts, 5).T.tolist()
    ) == [[1, 2, 5], [2, 1, 6]]
    assert input_sizes == [3]
    monkeypatch.setattr(
        symbol_strings, "_hashes", lambda ngrams: np.zeros(len(ngrams), np.uint64)
    )
    assert sorted(
        symbol_strings._aggregate_frequent_strings(partial_counts, 5).T.tolist()
    ) == [[1, 2, 5], [2, 1, 6]]


def test_ngram_counts_are_exact_across_partitions(spark):
    rng = random.Random(5)
    texts = encode_texts(
        [
            rng.choices([1, 2, 300, 70_000, 1 << 30], k=rng.randrange(12))
            for _ in range(150)
        ]
    )
    expected_counts = Counter(
        symbols_to_bytes(*text[start : start + 3].tolist())
        for text in texts
        for start in range(len(text) - 2)
    )
    symbols_df = spark.createDataFrame(
        pa.table({"symbols": encode(texts)})
    ).repartition(4)
    actual_counts = count_strings(symbols_df, 3, 5, len(texts.values)).collect()
    assert sorted(map(tuple, actual_counts)) == sorted(
        entry for entry in expected_counts.items() if entry[1] >= 5
    )


@pytest.mark.parametrize("last_common", [None, 0, 2, 300, 1 << 30])
def test_counts_all_ngram_lengths_exactly_in_one_shuffle_regardless_of_common_symbols(
    spark, last_common
):
    rng = random.Random(6)
    texts = encode_texts(
        [
            rng.choices([1, 2, 300, 70_000, 1 << 30], k=rng.randrange(12))
            for _ in range(400)
        ]
        * 2
    )
    expected_counts = Counter(
        symbols_to_bytes(*text[start : start + length].tolist())
        for text in texts
        for length in (2, 3, 4)
        for start in range(len(text) - length + 1)
    )
    symbols_df = spark.createDataFrame(pa.table({"symbols": encode(texts)}))
    common_symbols = [] if last_common is None else [(last_common, len(texts.values))]
    counts_df = count_strings(
        symbols_df,
        4,
        5,
        len(texts.values),
        2,
        create_df(spark, common_symbols, "symbol int, count long"),
    )
    assert sorted(map(tuple, counts_df.collect())) == sorted(
        entry for entry in expected_counts.items() if entry[1] >= 5
    )
    assert (
        get_executed_plan(counts_df)
        .partition("== Initial Plan ==")[0]
        .count("Exchange")
        == 1
    )


def test_common_symbol_pair_does_not_cause_bucket_skew():
    partitioner = symbol_strings._PrefixPartitioner(2, 4, last_common=2)
    columns = np.concatenate(
        list(
            partitioner.to_deal(
                encode_texts([[1, 2, symbol] for symbol in range(3, 1000)])
            )
        ),
        axis=1,
    )
    partition_keys = partitioner.keys(np.unique(columns, axis=1))
    assert np.unique(partition_keys, axis=1, return_counts=True)[1].max() == 1


def test_ngrams_are_counted_once_for_all_tree_levels(spark, monkeypatch):
    calls = []
    monkeypatch.setattr(
        language_model,
        "count_strings",
        lambda *args: calls.append(args) or count_strings(*args),
    )
    train_texts = [*EDGE_CASE_TEXTS, None, "", "one", "one two", "one two three"] * 6
    texts = dict(enumerate(train_texts))
    model = fit_language_model(
        documents(
            spark, [(None if doc_id % 3 else 1, text) for doc_id, text in texts.items()]
        )
    )
    scores = dict(
        collect_sorted_rows(
            score_texts(documents(spark, texts.items()), model), "doc_id", "score"
        )
    )
    assert scores == pytest.approx(
        plain.score_with_suffix_tree(train_texts, texts), rel=1e-9
    )
    assert len(calls) == 1


def count_shuffled_rows(spark, job_group: str) -> int:
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    jvm_context.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    tracked_stage_ids = filter(tracker.getStageInfo, stage_ids)
    return sum(
        jvm_context.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in tracked_stage_ids
    )


def test_non_broadcast_ngrams_do_not_shuffle_one_row_per_occurrence(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    texts = {doc_id: f"{generate_text(doc_id, 30, 20)} " * 100 for doc_id in range(10)}
    documents_df = documents(spark, texts.items())
    model = fit_language_model(documents_df, TreeSettings(head_size=20))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "scoring")
    try:
        scores = dict(
            collect_sorted_rows(score_texts(documents_df, model), "doc_id", "score")
        )
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert scores == pytest.approx(
        plain.score_with_suffix_tree(list(texts.values()), texts), rel=1e-9
    )
    assert 0 < count_shuffled_rows(spark, "scoring") < model.train_tokens / 20


def test_weight_lookup_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        symbol_strings, "_hashes", lambda ngrams: np.zeros(len(ngrams), np.uint64)
    )
    table = symbol_strings._WeightedStrings(
        np.array([[1, 2], [2, 1]]), np.array([0.5, 2.0])
    )
    matched_indices, weights = table.find(
        np.array([[2, 1], [3, 3], [1, 2]]), np.zeros(3, np.uint64)
    )
    assert (matched_indices.tolist(), weights.tolist()) == ([0, 2], [2.0, 0.5])


def test_model_trained_on_empty_corpus_can_score_texts(spark):
    model = fit_language_model(documents(spark, []))
    assert collect_sorted_rows(score_texts(documents(spark, [(1, "a b")]), model)) == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert score_texts(documents(spark, []), model).isEmpty()


def test_language_model_query_outperforms_baseline_on_held_out_documents(
    spark, sample_dir
):
    texts = read_texts(sample_dir)
    rows = queries.language_model_scores(spark, sample_dir).collect()
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    expected = plain.score_with_add_one_smoothing(
        [texts[doc_id] for doc_id in texts.keys() - held_out_ids], texts
    )
    assert {row.doc_id for row in rows if row.held_out} == held_out_ids and len(
        rows
    ) == len(texts)
    assert all(
        (row.n_tokens, row.n_known, row.base_score)
        == pytest.approx(expected[row.doc_id])
        for row in rows
    )
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.9
