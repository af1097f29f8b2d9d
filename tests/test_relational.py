"""Tests for relational primitives against brute-force results, using groups that span many partitions."""

import random
from collections import Counter
from itertools import groupby, pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import collect_list, desc, spark_partition_id

from claimtrail.relational import components, ordering, pairs, similarity
from tests import brute_force
from tests.support import assert_same_rows, create_df, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def skewed() -> list[tuple]:
    """Return (key, value, id) rows with null keys, tied values, and a hot key covering about half the rows."""
    rng = random.Random(1)
    keys = ["hot", "hot", "hot", None, "single", "many"]
    rows = [
        (rng.choice(keys), float(rng.randrange(40)), row_id) for row_id in range(600)
    ]
    return [
        (f"key {row_id}" if key == "many" else key, value, row_id)
        for key, value, row_id in rows
    ]


def group_by_key(rows):
    sorted_rows = sorted(rows, key=lambda row: (str(row[0]), row[1:]))
    return {key: list(group) for key, group in groupby(sorted_rows, lambda row: row[0])}


def test_row_numbers_are_consecutive_across_slices(spark, skewed):
    df = create_df(spark, skewed, "key string, value double, id long")
    expected = [
        (*row, row_number)
        for group in group_by_key(skewed).values()
        for row_number, row in enumerate(reversed(group), 1)
    ]
    assert_same_rows(
        collect_sorted_rows(
            ordering.with_row_number(df, "place", ["key"], [desc("value"), desc("id")])
        ),
        expected,
    )


def test_hot_key_is_distributed_across_slices(spark, skewed):
    sliced_df = ordering.assign_range_slices(
        create_df(spark, skewed, "key string, value double, id long"), ["key"], ["id"]
    )
    assert (
        max(
            count
            for _, count in collect_sorted_rows(
                sliced_df.groupBy(ordering.SLICE_COLUMN).count()
            )
        )
        < len(skewed) / 5
    )


def test_previous_row_lookup_skips_slices_emptied_by_filter(spark, skewed):
    sliced_df = ordering.assign_range_slices(
        create_df(spark, skewed, "key string, value double, id long"),
        ["key"],
        ["value", "id"],
    )
    result_df = ordering.with_previous_row(
        sliced_df.where("value NOT BETWEEN 3 AND 36"), ["key"], ["value", "id"]
    )
    groups = group_by_key([row for row in skewed if not 3 <= row[1] <= 36]).values()
    expected = [
        (row[2], previous_row[2])
        for group in groups
        for previous_row, row in pairwise([(None,) * 3, *group])
    ]
    assert_same_rows(collect_sorted_rows(result_df, "id", "previous.id"), expected)


def test_distribution_interpolates_like_numpy(spark, skewed):
    df = create_df(
        spark, [*skewed, ("hot", None, -1)], "key string, value double, id long"
    )
    values_by_key = {
        key: [row[1] for row in group] for key, group in group_by_key(skewed).items()
    }
    expected = [
        (
            key,
            len(group),
            float(np.mean(group)),
            *np.quantile(group, [0.5, 0.93]).tolist(),
        )
        for key, group in values_by_key.items()
    ]
    assert_same_rows(
        collect_sorted_rows(
            ordering.summarize_distribution(df, ["key"], "value", median=0.5, high=0.93)
        ),
        expected,
    )


def test_skew_join_returns_each_pair_once_and_distributes_hot_key(spark, skewed):
    left_rows = [(key,) for key, _, _ in skewed[:300]] + [("unpaired",)] * 60
    right_rows = skewed[200:]
    left_df = create_df(spark, left_rows, "key string")
    right_df = create_df(spark, right_rows, "key string, value double, id long")
    result = collect_sorted_rows(
        pairs.skew_join(left_df, right_df, ["key"], tile_rows=30).withColumn(
            "task", spark_partition_id()
        )
    )
    expected = [
        row
        for (key,) in left_rows
        for row in right_rows
        if key is not None and key == row[0]
    ]
    assert_same_rows([row[:-1] for row in result], expected)
    assert max(Counter(row[-1] for row in result).values()) < len(expected) / 4


def test_connected_components_handles_long_chains_and_large_stars(spark):
    rng = random.Random(2)
    nodes = rng.sample(range(-500, 500), 1000)
    edges = [*pairwise(sorted(nodes[:200])), *pairwise(nodes[200:400])]
    edges += [(nodes[400], node) for node in nodes[400:700]]
    edges += [tuple(rng.choices(nodes[700:], k=2)) for _ in range(120)]
    result_df = components.connected_components(
        create_df(spark, [(node,) for node in nodes], "node long"),
        create_df(spark, edges, "node long, neighbour long"),
    )
    actual = {
        frozenset(members)
        for _, members in collect_sorted_rows(
            result_df.groupBy("component").agg(collect_list("node"))
        )
    }
    assert actual == set(brute_force.connected_components(nodes, edges).values())


def test_connected_nodes_are_labelled_with_min_node_in_component(spark):
    edges_df = create_df(
        spark,
        [(9, 4), (4, 7), (7, 8), (8, 2), (5, 6), (3, 3)],
        "node long, neighbour long",
    )
    assert dict(
        collect_sorted_rows(components.label_components_by_min_node(edges_df))
    ) == {2: 2, 4: 2, 7: 2, 8: 2, 9: 2, 5: 5, 6: 5}


@pytest.fixture(scope="module")
def texts() -> tuple[list[tuple], list[tuple]]:
    """Return two lists of (id, block, text) rows, using a small alphabet so that many strings are similar."""
    rng = random.Random(3)

    def generate_rows() -> list[tuple]:
        words = [
            "".join(rng.choices("aab é😀%"[: rng.choice((3, 7))], k=rng.randrange(14)))
            for _ in range(130)
        ]
        return [
            (row_id, rng.choice((1, 1, 2, None)), word)
            for row_id, word in enumerate([*words, None, "ab" * 150])
        ]

    return generate_rows(), generate_rows()


def create_join_inputs(spark, texts):
    schemas = "a long, block long, ours string", "b long, block long, theirs string"
    return [create_df(spark, rows, schema) for rows, schema in zip(texts, schemas)]


def iter_candidate_pairs(texts, blocked=True):
    for (a, left_block, left_text), (b, right_block, right_text) in product(*texts):
        if None not in (left_text, right_text) and (
            not blocked or (left_block is not None and left_block == right_block)
        ):
            yield a, b, left_text, right_text


def test_containment_join_finds_every_pair_once(spark, texts):
    result_df = similarity.containment_join(
        *create_join_inputs(spark, texts), "ours", "theirs", ["block"]
    )
    expected = [
        (a, b)
        for a, b, left_text, right_text in iter_candidate_pairs(texts)
        if left_text in right_text or right_text in left_text
    ]
    assert_same_rows(collect_sorted_rows(result_df, "a", "b"), expected)


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_edit_distance_join_finds_every_pair_once(spark, texts, max_edits):
    result_df = similarity.edit_distance_join(
        *create_join_inputs(spark, texts), "ours", "theirs", ["block"], max_edits
    )
    distances = [
        (a, b, brute_force.edit_distance(left_text, right_text))
        for a, b, left_text, right_text in iter_candidate_pairs(texts)
    ]
    assert_same_rows(
        collect_sorted_rows(result_df, "a", "b", "edits"),
        [pair for pair in distances if pair[2] <= max_edits],
    )


@pytest.mark.parametrize("threshold", [0.25, 0.6, 1.0])
def test_trigram_join_finds_every_pair_once(spark, texts, threshold):
    left_df, right_df = (df.drop("block") for df in create_join_inputs(spark, texts))
    result_df = similarity.trigram_join(left_df, right_df, "ours", "theirs", threshold)
    candidate_pairs = iter_candidate_pairs(texts, blocked=False)
    scores = [
        (a, b, brute_force.jaccard(left_text, right_text))
        for a, b, left_text, right_text in candidate_pairs
    ]
    assert_same_rows(
        collect_sorted_rows(result_df, "a", "b", "similarity"),
        [pair for pair in scores if pair[2] >= threshold],
    )
