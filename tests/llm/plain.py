"""Naive reference implementations of the operators, for small sets of texts keyed by document ID."""

import math
import re
import string
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

import numpy as np

Texts = dict[int, str | None]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text: str | None) -> list[str]:
    return words((text or "").translate(_LOWER))


def windows(items: list[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def remove_duplicate_spans(texts: Texts, width: int) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        doc_words = words(texts[doc_id])
        ngrams = windows(doc_words, width)
        duplicate_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(width)
        }
        deduplicated[doc_id] = [
            word
            for position, word in enumerate(doc_words)
            if position not in duplicate_positions
        ]
        seen.update(ngrams)
    return deduplicated


def compute_base_metrics(text: str | None) -> tuple[int, int, int, int, int, bool]:
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigram_counts = Counter(windows(doc_words, 3))
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(windows(doc_words, 3))
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(doc_words) < 50 or 100 * len(repeated_positions) > 50 * len(doc_words)
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def score_with_add_one_smoothing(
    train_texts: list[str | None], texts: Texts
) -> dict[int, tuple[int, int, float]]:
    """Return each text's token count, in-vocabulary token count and log10 probability. None is the end token."""
    counts = Counter(
        token for text in train_texts for token in [*lowercase_words(text), None]
    )
    denominator = counts.total() + len(counts) + 1
    scores = {}
    for doc_id, text in texts.items():
        frequencies = [counts[token] for token in [*lowercase_words(text), None]]
        scores[doc_id] = (
            len(frequencies),
            sum(map(bool, frequencies)),
            sum(math.log10((count + 1) / denominator) for count in frequencies),
        )
    return scores


def score_with_suffix_tree(
    train_texts: list[str | None], texts: Texts
) -> dict[int, float]:
    """Return each text's log10 probability under a suffix tree with default settings. Rare words map to ""."""
    counts = Counter(
        token for text in train_texts for token in [*lowercase_words(text), None]
    )
    denominator = counts.total() + len(counts) + 1
    root = {
        token: (count + 1) / denominator
        for token, count in counts.items()
        if count >= 5 or token is None
    }
    root[""] = 1 - sum(root.values())

    def get_transitions(text: str | None) -> list[tuple[tuple, str | None]]:
        symbols = (
            None,
            *(word if word in root else "" for word in lowercase_words(text)),
            None,
        )
        return [
            (symbols[max(position - 3, 0) : position], symbols[position])
            for position in range(1, len(symbols))
        ]

    transition_counts = defaultdict(Counter)
    for context, symbol in (
        transition for text in train_texts for transition in get_transitions(text)
    ):
        for start in range(len(context)):
            transition_counts[context[start:]][symbol] += 1

    @cache
    def predict_next(context: tuple) -> dict[str | None, float]:
        if not context:
            return root
        parent_probs = predict_next(context[1:])
        total = transition_counts[context].total()
        frequent_counts = {
            symbol: count
            for symbol, count in transition_counts[context].items()
            if count >= 5
        }
        rare_count = total - sum(frequent_counts.values())
        rare_parent_prob = max(
            1 - sum(parent_probs[symbol] for symbol in frequent_counts), 1e-12
        )
        outcomes = [
            *(
                (count, parent_probs[symbol])
                for symbol, count in frequent_counts.items()
            ),
            (rare_count, rare_parent_prob),
        ]
        if sum(
            count * math.log(count / total / prob) for count, prob in outcomes if count
        ) <= 4 * len(frequent_counts):
            return parent_probs
        prior = 20 * (len(frequent_counts) + 1)
        return {
            symbol: (
                frequent_counts.get(symbol, rare_count * prob / rare_parent_prob)
                + prior * prob
            )
            / (total + prior)
            for symbol, prob in parent_probs.items()
        }

    return {
        doc_id: base_score
        + sum(
            math.log10(predict_next(context)[symbol] / root[symbol])
            for context, symbol in get_transitions(texts[doc_id])
        )
        for doc_id, (*_, base_score) in score_with_add_one_smoothing(
            train_texts, texts
        ).items()
    }


def get_shingles(text: str | None) -> set[tuple[str, ...]]:
    doc_words = lowercase_words(text)
    return set(windows(doc_words, min(5, len(doc_words)))) if doc_words else set()


def near_duplicate_groups(texts: Texts) -> dict[int, int]:
    """Map each document to the minimum ID in its near-duplicate group, comparing all pairs that share a shingle."""
    shingle_sets = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    groups = {doc_id: doc_id for doc_id in texts}
    for left, right in {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }:
        low, high = sorted((groups[left], groups[right]))
        if low != high and 100 * len(
            shingle_sets[left] & shingle_sets[right]
        ) >= 75 * len(shingle_sets[left] | shingle_sets[right]):
            groups = {
                doc_id: low if group == high else group
                for doc_id, group in groups.items()
            }
    return groups


def find_nearest_neighbours(
    vectors: dict[int, list[float]], query_ids: list[int], k: int = 5
) -> dict[int, list[tuple[int, float]]]:
    """Return the IDs and cosine similarities of each query's ``k`` nearest neighbours, excluding the query itself."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    norms = np.linalg.norm(matrix, axis=1)
    neighbours = {}
    for query_id in query_ids:
        similarities = (matrix * matrix[ids == query_id]).sum(axis=1) / (
            norms * norms[ids == query_id]
        )
        ranked_indices = [
            index
            for index in np.lexsort((ids, -similarities))[: k + 1]
            if ids[index] != query_id
        ]
        neighbours[query_id] = [
            (int(ids[index]), float(similarities[index]))
            for index in ranked_indices[:k]
        ]
    return neighbours
