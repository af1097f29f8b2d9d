"""Quality rules that compare a document's character and common-word distributions with per-language profiles."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    median,
    row_number,
    sort_array,
    struct,
)

from claimtrail.llm.batches import Columns, add_columns, count_keys, map_slices
from claimtrail.llm.frames import left_join_as_struct, text_column
from claimtrail.llm.ragged import Ragged, range_coverage_mask
from claimtrail.llm.words import CHARACTER_CLASSES, TokenizedTexts, is_character_start
from claimtrail.sources.storage import materialize, materialize_with_cleanup

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_REPEAT_WORDS = 3
_QUALITY_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, nearest_language string, character_distance double, word_distance double"
)


@dataclass(frozen=True)
class LanguageProfile:
    """A language's expected relative frequencies of the `CHARACTER_CLASSES` and of its lowercased common words."""

    language: str
    class_shares: Sequence[float]
    word_shares: dict[str, float]


@dataclass(frozen=True)
class LanguageProfiles:
    """Profiles of the most common languages in memory (``head``), and of any others in a DataFrame (``tail``)."""

    head: Sequence[LanguageProfile] = ()
    tail: DataFrame | None = None
    language_column: str = "lang"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds on length, repetition and Jensen-Shannon distance.

    Histograms of fewer than ``min_words`` words are too noisy to compare.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.15
    max_word_distance: float = 0.3


def fit_profiles(
    documents: DataFrame,
    language_column: str = "lang",
    common_words: int = 24,
    min_words: int = 50,
    min_documents: int = 5,
    head_share: float = 0.001,
) -> LanguageProfiles:
    """Fit a profile per language on all documents with at least ``min_words`` words; null is its own language.

    Character class shares are medians over documents, so they are robust to outliers. A language needs
    ``min_documents`` documents regardless of corpus size. Languages with at least ``head_share`` of the documents
    form the head, so at most ``1 / head_share`` profiles are collected. Word count ties are broken lexicographically.
    """
    texts = documents.select(
        text_column(), _language_label(language_column).alias("language")
    )
    language_stats = materialize(_compute_class_medians(texts, min_words))
    (total,) = language_stats.agg(coalesce(F.sum("documents"), lit(0))).first()
    top_words = (
        _find_common_words(texts, min_words, common_words)
        .groupBy("language")
        .agg(sort_array(collect_list(struct("word", "count"))).alias("common"))
    )
    eligible = language_stats.where(col("documents") >= min_documents)
    profiles = materialize_with_cleanup(
        documents.sparkSession, lambda: eligible.join(top_words, "language", "left")
    )
    in_head = col("documents") / max(total, 1) >= head_share
    head = tuple(
        map(
            _row_to_profile,
            profiles.where(in_head).toArrow().sort_by("language").to_pylist(),
        )
    )
    tail = profiles.where(~in_head)
    return LanguageProfiles(head, None if tail.isEmpty() else tail, language_column)


def _language_label(language_column: str) -> Column:
    return coalesce(col(language_column).cast("string"), lit(""))


def _row_to_profile(row: dict[str, Any]) -> LanguageProfile:
    word_shares = {
        entry["word"]: entry["count"] / row["words"] for entry in row["common"] or ()
    }
    return LanguageProfile(
        row["language"],
        tuple(_normalize_counts(np.array(row["medians"])).tolist()),
        word_shares,
    )


def _compute_class_medians(texts: DataFrame, min_words: int) -> DataFrame:
    """Compute each language's character class share ``medians`` and its ``words`` and ``documents`` counts."""

    def compute_class_shares(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts(batch["text"])
        is_long = words.counts >= min_words
        # Rounding leaves at most 1001 distinct values, which bounds the memory used by the exact median.
        shares = _normalize_counts(_count_character_classes(words)[is_long]).round(3)
        return batch["language"].filter(is_long), words.counts[is_long], *shares.T

    schema = ", ".join(
        [
            "language string, words long",
            *(f"{name} double" for name in CHARACTER_CLASSES),
        ]
    )
    medians = array(*map(median, CHARACTER_CLASSES)).alias("medians")
    return (
        map_slices(texts, compute_class_shares, schema)
        .groupBy("language")
        .agg(medians, F.sum("words").alias("words"), count("*").alias("documents"))
    )


def _find_common_words(
    texts: DataFrame, min_words: int, common_words: int
) -> DataFrame:
    """Return ``language``, ``word`` and ``count`` for the most frequent words in each language."""

    def extract_words(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts(pc.ascii_lower(batch["text"]))
        is_counted = words.counts[words.owners] >= min_words
        return batch["language"].take(words.owners[is_counted]), words.strings().filter(
            is_counted
        )

    counts = count_keys(texts, extract_words, "language string, word string")
    rank = row_number().over(
        Window.partitionBy("language").orderBy(desc("count"), "word")
    )
    return (
        counts.withColumn("rank", rank).where(col("rank") <= common_words).drop("rank")
    )


def apply_quality_rules(
    documents: DataFrame,
    profiles: LanguageProfiles,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add counts, profile distances and a ``kept`` flag to each document.

    The counts are ``n_words``, ``word_chars``, ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines
    that duplicate an earlier one) and ``n_repeat_words`` (words in repeated trigrams). A text that is too short or
    too repetitive is marked ``base_failed``. Any other is kept if its ``character_distance`` and ``word_distance``
    to some profile, the ``nearest_language``, are within the thresholds. Each threshold is widened by the expected
    sampling noise for the text's length.

    A text is compared with every head profile and with the profile of its own language. If its language has no
    profile, only the base rules apply. Documents without the language column are compared with the head, if any.

    Null text is treated as empty. Distances are null if the text is too short or has no profile to compare with.
    Ties go to the first profile, with a tail profile ordered last.
    """
    head = profiles.head

    def evaluate_batch(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts(batch["text"])
        *counts, repeat_words = _compute_base_counts(words)
        is_short = words.counts < thresholds.min_words
        failed = is_short | (
            100 * repeat_words > thresholds.max_repeat_percent * words.counts
        )
        comparisons = _compute_profile_distances(
            words, head, thresholds
        ), _compute_joined_profile_distances(batch, thresholds)
        distances, ratios = map(np.concatenate, zip(*comparisons))
        is_match = (ratios <= 1).all(axis=1)
        nearest = np.lexsort((ratios.sum(axis=1), ~is_match), axis=0)[0]
        languages = pa.array(
            [*(profile.language for profile in head), None], pa.string()
        ).take(nearest)
        languages = pc.coalesce(languages, batch["language"]).to_numpy(
            zero_copy_only=False
        )
        nearest_distances = distances[nearest, :, np.arange(len(batch))].T
        unprofiled = ~batch["profiled"].to_numpy(zero_copy_only=False)
        nearest_columns = [
            pa.array(values, mask=is_short | unprofiled)
            for values in (languages, *nearest_distances)
        ]
        return (
            words.counts,
            *counts,
            repeat_words,
            failed,
            ~failed & (unprofiled | is_match.any(axis=0)),
            *nearest_columns,
        )

    def add_quality_columns(
        df: DataFrame, label: Column, has_profile: Column, *profile_columns: Column
    ) -> DataFrame:
        inputs = (
            text_column(),
            label.alias("language"),
            has_profile.alias("profiled"),
            *profile_columns,
        )
        return add_columns(df, evaluate_batch, _QUALITY_RESULT_SCHEMA, *inputs)

    if profiles.language_column.lower() not in map(str.lower, documents.columns):
        return add_quality_columns(documents, lit(""), lit(bool(head)))
    label = _language_label(profiles.language_column)
    in_head = label.isin([profile.language for profile in head])
    if profiles.tail is None:
        return add_quality_columns(documents, label, in_head)
    # Exclude head languages from the join, where they would be hot keys and cause skew.
    tail_docs, profile_column = left_join_as_struct(
        documents.where(~in_head), profiles.tail, label
    )
    tail_docs = add_quality_columns(
        tail_docs,
        label,
        col(profile_column).isNotNull(),
        col(profile_column).alias("own"),
    ).drop(profile_column)
    return add_quality_columns(documents.where(in_head), label, lit(True)).union(
        tail_docs
    )


def jensen_shannon_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Compute the Jensen-Shannon distance, from 0 to 1, between distributions along the last axis."""

    def entropy(distribution: np.ndarray) -> np.ndarray:
        return -(
            distribution * np.log2(np.where(distribution > 0, distribution, 1))
        ).sum(axis=-1)

    divergence = entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2
    return np.sqrt(divergence.clip(0, 1))


def _compute_profile_distances(
    words: TokenizedTexts,
    profiles: Sequence[LanguageProfile],
    thresholds: QualityThresholds,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distances and their ratios to the thresholds, indexed by profile, histogram type and text."""
    vocabulary = sorted({word for profile in profiles for word in profile.word_shares})
    word_ids = pc.index_in(
        pc.ascii_lower(words.strings()), pa.array(vocabulary, pa.string())
    ).fill_null(len(vocabulary))
    word_counts = Ragged(word_ids.to_numpy(), words.offsets).histograms(
        len(vocabulary) + 1
    )
    class_counts = _count_character_classes(words)

    distances, ratios = np.zeros((2, len(profiles), 2, len(words.counts)))
    for profile_idx, profile in enumerate(profiles):
        common_counts = word_counts[
            :, [vocabulary.index(word) for word in profile.word_shares]
        ]
        word_shares = [
            *profile.word_shares.values(),
            max(1 - sum(profile.word_shares.values()), 0),
        ]
        checks = (
            (class_counts, profile.class_shares, thresholds.max_character_distance),
            (
                np.column_stack(
                    [common_counts, words.counts - common_counts.sum(axis=1)]
                ),
                word_shares,
                thresholds.max_word_distance,
            ),
        )
        for check_idx, (counts, expected, threshold) in enumerate(checks):
            # A sample of size n from the profile itself diverges from it by about (bins - 1) / (8 n ln 2) bits.
            sampling_noise = (len(expected) - 1) / (
                8 * np.log(2) * np.maximum(counts.sum(axis=1), 1)
            )
            distances[profile_idx, check_idx] = jensen_shannon_distance(
                _normalize_counts(counts), np.array(expected)
            )
            ratios[profile_idx, check_idx] = distances[
                profile_idx, check_idx
            ] / np.sqrt(threshold**2 + sampling_noise)
    return distances, ratios


def _compute_joined_profile_distances(
    batch: pa.RecordBatch, thresholds: QualityThresholds
) -> tuple[np.ndarray, np.ndarray]:
    """Run `_compute_profile_distances` against the profile joined to each text in the ``own`` column.

    Distances and ratios are infinite for texts without a joined profile.
    """
    distances, ratios = np.full((2, 1, 2, len(batch)), np.inf)
    if "own" in batch.column_names:
        languages = batch["language"].dictionary_encode().indices.to_numpy()
        for language in np.unique(
            languages[batch["profiled"].to_numpy(zero_copy_only=False)]
        ):
            rows = np.flatnonzero(languages == language)
            profile = _row_to_profile(batch["own"][rows[0]].as_py())
            distances[..., rows], ratios[..., rows] = _compute_profile_distances(
                TokenizedTexts(batch["text"].take(rows)), [profile], thresholds
            )
    return distances, ratios


def _compute_base_counts(
    words: TokenizedTexts,
) -> tuple[np.ndarray, np.ndarray, list[int], np.ndarray]:
    """Count each text's word characters, symbols, duplicate lines and words in repeated n-grams."""
    data = words.texts.values
    offsets = words.texts.offsets
    lines_per_text = (
        [line for line in text.tobytes().split(b"\n") if line.strip()]
        for text in words.texts
    )
    repeats = np.concatenate(words.recurrences(_REPEAT_WORDS))
    return (
        Ragged(words.in_word & is_character_start(data), offsets).sums(),
        Ragged(_IS_SYMBOL[data], offsets).sums(),
        [len(lines) - len(set(lines)) for lines in lines_per_text],
        Ragged(
            range_coverage_mask(repeats, repeats + _REPEAT_WORDS, len(words.starts)),
            words.offsets,
        ).sums(),
    )


def _count_character_classes(words: TokenizedTexts) -> np.ndarray:
    return words.character_classes().histograms(len(CHARACTER_CLASSES))


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    totals = counts.sum(axis=-1, keepdims=True)
    return counts / np.where(totals > 0, totals, 1)
