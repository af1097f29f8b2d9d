import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from claimtrail.llm import queries
from claimtrail.llm.bpe import (
    build_lexicon,
    decode_ids,
    encode_batch,
    encode_texts,
    build_lexicon_from_words,
)
from claimtrail.llm.merges import MergeRules, load_merge_rules
from claimtrail.llm.ragged import Ragged
from claimtrail.llm.tokenizing import LibraryEncoder
from claimtrail.llm.transducer import Lexicon, compile_lexicon
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    read_texts,
)
from tests.support import create_df, collect_sorted_rows

FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\r",
    "\x1c",
    "\x85",
    " ",
    "　",
    "'",
    "'",
    "s",
    "t",
    "re",
    "ve",
    "ll",
    "d",
    "m",
    "S",
    "the",
    "aaaa",
    "é",
    "é",
    "日",
    "😀",
    "1",
    "²",
    "!",
    "...",
    "<|endoftext|>",
    "<|",
    "\x00",
]
EDGE_CASE_TEXTS_STRATEGY = st.lists(
    st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
    max_size=5,
)


def create_lexicon(content: bytes, directory) -> Lexicon:
    (directory / "lexicon.arrow").write_bytes(content)
    return Lexicon(str(directory / "lexicon.arrow"))


def as_lists(rows: Ragged) -> list[list[int]]:
    return [row.tolist() for row in rows]


@pytest.fixture(scope="module")
def encoders(definition, tmp_path_factory):
    rules = load_merge_rules(definition)
    lexicon = create_lexicon(
        build_lexicon_from_words([b" the", b"the", b" ", b"'s", b"aaaa"], rules),
        tmp_path_factory.mktemp("lexicon"),
    )
    return (
        lambda texts: encode_batch(texts, lexicon, rules),
        LibraryEncoder(definition).encode,
    )


@settings(deadline=None, max_examples=400)
@given(texts=EDGE_CASE_TEXTS_STRATEGY)
def test_both_encoders_match_library_token_ids(encoders, library_ids, texts):
    for encode in encoders:
        assert as_lists(encode(pa.array(texts, pa.string()))) == list(
            map(library_ids, texts)
        )


def test_long_word_merges_match_library(encoders, library_ids):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aeinrsté", k=length)) for length in (40, 64, 65, 20_000)
    ] + ["=" * 999, " " * 200]
    for encode in encoders:
        assert as_lists(encode(pa.array(texts))) == list(map(library_ids, texts))


@settings(deadline=None)
@given(
    rows=st.lists(
        st.lists(st.integers(0, 255) | st.integers(0, 50_300), max_size=12), max_size=4
    )
)
def test_decoding_arbitrary_ids_matches_library(definition, tokenizer, rows):
    decoded = load_merge_rules(definition).decode(
        Ragged.of_lists(pa.array(rows, pa.list_(pa.int32())))
    )
    assert decoded == [tokenizer.decode(ids, skip_special_tokens=False) for ids in rows]


def test_transducer_shares_suffixes_and_accepts_only_lexicon_words(tmp_path):
    entries = {b"walk": (1,), b"walked": (1, 8), b"walking": (1, 9)}
    entries |= {b"talk": (2,), b"talked": (2, 8), b"talking": (2, 9)}
    lexicon = create_lexicon(compile_lexicon(entries), tmp_path)
    # States: one start, four shared by both stems, three within the suffixes, one after them, and one accepting.
    assert lexicon.state_count == 10
    lookup_words = [*entries, b"wal", b"walks", b"walkeded", b"x", b""]
    token_ids = lexicon.look_up(Ragged.of_bytes(pa.array(lookup_words)))
    assert as_lists(token_ids) == [list(entries.get(word, ())) for word in lookup_words]


def test_empty_lexicon_lookup_returns_no_ids(tmp_path):
    assert as_lists(
        create_lexicon(compile_lexicon({}), tmp_path).look_up(
            Ragged.of_bytes(pa.array([b"a"]))
        )
    ) == [[]]


def test_non_byte_level_tokenizer_is_rejected_by_merge_rules_but_supported_by_library_encoder(
    word_level_definition,
):
    with pytest.raises(ValueError, match="byte-level"):
        MergeRules(word_level_definition)
    expected = (
        Tokenizer.from_str(word_level_definition)
        .encode("Two  Words", add_special_tokens=False)
        .ids
    )
    assert as_lists(
        LibraryEncoder(word_level_definition).encode(pa.array(["Two  Words", None]))
    ) == [expected, []]


def test_round_trip_preserves_edge_case_and_duplicate_rows(
    spark, library_ids, tmp_path
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 500)]),
        (None, "twice"),
        (None, "twice"),
    ]
    lexicon = build_lexicon(documents(spark, rows), max_words=2)
    token_ids = create_lexicon(lexicon, tmp_path).look_up(
        Ragged.of_bytes(pa.array([b" la", b" w", b"twice"]))
    )
    assert np.array_equal(token_ids.lengths > 0, [True, True, False])

    result = decode_ids(encode_texts(documents(spark, rows), lexicon)).collect()
    assert len(result) == len(rows)
    assert_conflicting_columns_preserved(result)
    assert all(
        (row.ids, row.decoded) == (library_ids(row.text), row.text or "")
        for row in result
    )


def test_handles_empty_input_and_null_ids(spark):
    assert encode_texts(
        documents(spark, []), build_lexicon(documents(spark, []))
    ).isEmpty()
    decoded_df = decode_ids(
        create_df(spark, [(None,), ([None, -1, 64],)], "ids array<int>")
    )
    assert collect_sorted_rows(decoded_df, "decoded") == [("",), ("a",)]


def test_round_trip_uses_one_python_worker_per_task(spark, definition, capsys):
    encoded_df = encode_texts(
        documents(spark, [(1, "one")]),
        build_lexicon_from_words([], load_merge_rules(definition)),
    )
    decode_ids(encoded_df).explain()
    assert len(re.findall("EvalPython|InArrow|InPandas", capsys.readouterr().out)) == 1


def test_decoding_dataframe_of_arbitrary_ids_matches_library(spark, tokenizer):
    rng = random.Random(2)
    # Synthetic data: random sequences of single-byte tokens, most of which are invalid UTF-8.
    rows = [rng.choices(range(256), k=rng.randrange(40)) for _ in range(3000)] + [
        list(range(50_300))
    ]
    decoded_df = decode_ids(
        create_df(spark, list(enumerate(rows)), "number int, ids array<int>")
    )
    expected = tokenizer.decode_batch(rows, skip_special_tokens=False)
    assert collect_sorted_rows(decoded_df, "number", "decoded") == list(
        enumerate(expected)
    )


def test_round_trip_query_hashes_match_library_ids_and_original_text(
    spark, test_data, library_ids
):
    def hash_text(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    data_dir = str(test_data / "sf0.001")
    encoded = [
        (doc_id, library_ids(text), text)
        for doc_id, text in sorted(read_texts(data_dir).items())
    ]
    expected = [
        (doc_id, len(ids), hash_text(",".join(map(str, ids))), hash_text(text or ""))
        for doc_id, ids, text in encoded
    ]
    assert collect_sorted_rows(queries.bpe_round_trip(spark, data_dir)) == expected
