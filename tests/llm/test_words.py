import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from claimtrail.llm.batches import SLICE_ROWS, SLICE_SIZE, slice_batches
from claimtrail.llm.words import CHARACTER_CLASSES, TokenizedTexts, window_hashes
from tests.llm import plain

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab \t\n\r\x0b\x00\x1cé 😀", max_size=40), max_size=6
)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_splits_words_on_ascii_whitespace_within_text_boundaries(texts):
    tokenized = TokenizedTexts(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [plain.words(text) for text in texts]
    all_words = [word for words in expected for word in words]
    assert tokenized.counts.tolist() == [len(words) for words in expected]
    assert tokenized.strings().to_pylist() == all_words
    assert (
        len(set(zip(all_words, tokenized.hashes)))
        == len(set(all_words))
        == len(set(tokenized.hashes))
    )
    assert tokenized.character_classes().lengths.tolist() == [
        len(text or "") for text in texts
    ]


def test_hashes_distinguish_words_differing_in_suffix_or_block_order():
    similar_words = [
        "a" * 8 + "b" * 8 + "c" * 8,
        "a" * 8 + "c" * 8 + "b" * 8,
        "a" * 999 + "b",
        "a" * 1000,
        "a",
        "a\x00",
    ]
    assert len(set(TokenizedTexts(pa.array([" ".join(similar_words)])).hashes)) == len(
        similar_words
    )


def test_window_hashes_match_if_and_only_if_windows_are_equal():
    text = " ".join(np.random.default_rng(1).choice(["a", "b"], 3000))
    for width in (2, 3, 5, 11):
        hashes = window_hashes(TokenizedTexts(pa.array([text])).hashes, width)
        windows = plain.windows(text.split(), width)
        assert (
            len(set(zip(windows, hashes, strict=True)))
            == len(set(windows))
            == len(set(hashes))
        )


def test_characters_are_classified_by_unicode_category():
    classes = TokenizedTexts(pa.array(["éÉ7 \n.!|😀"])).character_classes().values
    assert [CHARACTER_CLASSES[class_id] for class_id in classes] == [
        *CHARACTER_CLASSES,
        "symbol",
    ]


def test_malformed_bytes_are_classified_as_symbols():
    # Intentionally invalid UTF-8.
    classes = (
        TokenizedTexts(pa.array([b"a\xff\xc3"]).view(pa.string()))
        .character_classes()
        .values
    )
    assert [CHARACTER_CLASSES[class_id] for class_id in classes] == [
        "lower",
        "symbol",
        "symbol",
    ]


def test_slices_respect_size_limits_and_preserve_all_rows():
    texts = ["x" * 300_000] * 9 + [None] * 5000 + ["y" * (3 * SLICE_SIZE)]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})])
    ]
    assert sum(slices, []) == texts
    assert all(
        len(batch) <= SLICE_ROWS
        and sum(len(text or "") for text in batch[:-1]) <= SLICE_SIZE
        for batch in slices
    )
