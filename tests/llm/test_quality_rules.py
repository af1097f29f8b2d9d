import random

import numpy as np
import pytest

from claimtrail.llm import queries
from claimtrail.llm.quality_rules import (
    LanguageProfiles,
    fit_profiles,
    jensen_shannon_distance,
    apply_quality_rules,
)
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    read_table_rows,
    read_texts,
)
from tests.support import create_df, collect_sorted_rows

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
COMMON_WORDS = {
    "en": ["the", "of", "and", "to"],
    "de": ["der", "die", "und", "zu"],
    None: ["le", "la", "et", "de"],
}


def generate_language_text(
    language: str | None, seed: int, words: int = 200, common_share: float = 0.45
) -> str:
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(COMMON_WORDS[language])
            if rng.random() < common_share
            else "".join(rng.choices("aeinrst", k=6))
        )
        for _ in range(words)
    )


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (generate_language_text(language, seed), language)
        for language in COMMON_WORDS
        for seed in range(12)
    ]
    uppercase_rows = [
        (generate_language_text("en", seed).upper(), "en") for seed in range(3)
    ]
    edge_case_rows = [(text, "xx") for text in EDGE_CASE_TEXTS[:-1]]
    return fit_profiles(
        create_df(
            spark, rows + uppercase_rows + edge_case_rows, "text string, lang string"
        ),
        common_words=4,
    )


def test_jensen_shannon_distance_matches_known_values():
    pairs = np.array([[[1, 0], [1, 0]], [[1, 0], [0, 1]], [[1, 0], [0.5, 0.5]]])
    assert jensen_shannon_distance(pairs[:, 0], pairs[:, 1]) == pytest.approx(
        [0, 1, 0.557923], abs=1e-6
    )


def test_languages_with_long_texts_get_profiles_robust_to_outliers(profiles):
    assert {
        profile.language: set(profile.word_shares) for profile in profiles.head
    } == {language or "": set(words) for language, words in COMMON_WORDS.items()}
    assert all(profile.class_shares[1] == 0 for profile in profiles.head)


def test_histogram_distances_and_base_rules_reject_independently(spark, profiles):
    texts = {
        1: generate_language_text("de", 100),
        2: generate_language_text("en", 101, words=50),
        3: generate_language_text("en", 102, words=49),
        4: generate_language_text("en", 103).upper(),
        5: generate_language_text("en", 104, common_share=0),
        6: f"{generate_language_text('en', 105)} {generate_language_text('en', 105)}",
    }
    result = {
        row.doc_id: row
        for row in apply_quality_rules(
            documents(spark, texts.items()), profiles
        ).collect()
    }
    assert [(row.base_failed, row.kept) for _, row in sorted(result.items())] == [
        (False, True),
        (False, True),
        (True, False),
        (False, False),
        (False, False),
        (True, False),
    ]
    assert [result[key].nearest_language for key in (1, 2, 3)] == ["de", "en", None]
    assert result[4].word_distance < 0.2 < result[4].character_distance
    assert result[5].character_distance < 0.2 < result[5].word_distance


def test_base_metrics_match_reference_for_edge_case_and_duplicate_rows(spark, profiles):
    half_repeated_text = " ".join(
        ["a b c"] * 10 + [f"w{number}" for number in range(30)]
    )
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, half_repeated_text, "a b c a b", "a a a a #<>"]),
        (None, "x y"),
        (None, "x y"),
    ]
    result = apply_quality_rules(documents(spark, rows), profiles).collect()
    assert len(result) == len(rows)
    assert_conflicting_columns_preserved(result)
    assert all(
        tuple(row[name] for name in BASE_COLUMNS)
        == plain.compute_base_metrics(row.text)
        for row in result
    )


def test_empty_input_fits_no_profiles_and_falls_back_to_base_rules(spark):
    assert (
        fit_profiles(create_df(spark, [], "text string, lang string"))
        == LanguageProfiles()
    )
    assert apply_quality_rules(documents(spark, []), LanguageProfiles()).isEmpty()
    result_df = apply_quality_rules(
        documents(spark, [(1, generate_language_text("en", 1)), (2, None)]),
        LanguageProfiles(),
    )
    assert collect_sorted_rows(result_df, "doc_id", "kept", "word_distance") == [
        (1, True, None),
        (2, False, None),
    ]


def test_rare_language_uses_own_profile_or_falls_back_to_base_rules(spark, tmp_path):
    rows = [
        (seed, generate_language_text("en", seed, words=60), "en")
        for seed in range(8000)
    ]
    rows += [(-seed, generate_language_text("de", seed), "de") for seed in range(1, 7)]
    # Synthetic cases: all-uppercase text, a language with one document, and a mislabelled document.
    rows += [
        (-7, generate_language_text("de", 7).upper(), "de"),
        (-8, generate_language_text(None, 8), "fr"),
        (-9, generate_language_text(None, 9), "en"),
    ]
    rows += [(-10, "le la", "fr"), (-11, None, "de")]
    create_df(spark, rows, "doc_id long, text string, lang string").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    output_rows = queries.quality_verdicts(spark, str(tmp_path)).collect()
    result = {row.doc_id: (row.kept, row.nearest_language) for row in output_rows}
    assert len(output_rows) == len(rows)
    assert [result[-key] for key in range(1, 12)] == [
        *[(True, "de")] * 6,
        (False, "de"),
        (True, None),
        (False, "en"),
        (False, None),
        (False, None),
    ]


def test_query_matches_reference_metrics_and_agrees_with_labels(spark, sample_dir):
    texts = read_texts(sample_dir)
    result = {
        row.doc_id: row for row in queries.quality_verdicts(spark, sample_dir).collect()
    }
    assert {key: row[1:7] for key, row in result.items()} == {
        key: plain.compute_base_metrics(texts[key]) for key in texts
    }
    eligible_labels = [
        row
        for row in read_table_rows(sample_dir, "labels")
        if not result[row["doc_id"]].base_failed
    ]
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    result[row["doc_id"]].kept == quality
                    for row in eligible_labels
                    if row["quality"] == quality
                ]
            )
            > 0.95
        )
