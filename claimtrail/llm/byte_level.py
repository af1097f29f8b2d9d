"""Shared byte-level BPE utilities: tokenizer files, the byte-to-Unicode mapping and pre-tokenization."""

import os
import re
from collections.abc import Callable, Collection
from functools import cache
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from claimtrail.llm.ragged import Ragged, concat_ranges
from claimtrail.llm.words import classify_bytes, is_character_start

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
# English contraction suffixes that form one pre-token with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def _build_byte_to_unicode() -> str:
    """Map visible bytes to themselves and all other bytes to characters from U+0100 up, as tokenizer files do."""
    substitutes = map(chr, range(256, 512))
    return "".join(
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    )


BYTE_TO_UNICODE = _build_byte_to_unicode()


def read_tokenizer_definition(path: str | None = None) -> str:
    """Read a tokenizer file, defaulting to ``$TOKENIZER_DIR/byte_bpe_50k.json``."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ).read_text(encoding="utf-8")


def is_plain_byte_level(config: dict[str, Any]) -> bool:
    """Check whether a tokenizer only splits text like `pretokenize_texts` and applies byte-level BPE merges."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(map(model.get, unsupported_options))
        and not any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in config["added_tokens"]
        )
        and all(char in model["vocab"] for char in BYTE_TO_UNICODE)
    )


def get_special_token_ids(config: dict[str, Any]) -> dict[bytes, int]:
    """Map each special token to its ID. These strings encode to a single token wherever they appear."""
    return {token["content"].encode(): token["id"] for token in config["added_tokens"]}


@cache
def _classify_character(character: str) -> int:
    """Classify a character by probing the tokenizers library, since Unicode tables differ between versions."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
        if (
            len(
                pre_tokenizer.pre_tokenize_str(
                    example + character.encode(errors="replace").decode()
                )
            )
            == 1
        ):
            return char_class
    return _SPACE


def pretokenize_texts(
    texts: pa.Array, special_tokens: Collection[bytes]
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of pre-tokens and each text's offsets into it. Null text is treated as empty.

    BPE merges never cross pre-token boundaries. A pre-token is a special token, a contraction, a run of whitespace,
    or a run of letters, digits or other symbols with an optional leading space.
    """
    text_bytes = Ragged.of_bytes(texts)
    spans = _find_special_token_spans(text_bytes, special_tokens)
    is_hard_boundary = np.zeros(len(text_bytes.values) + 1, bool)
    is_hard_boundary[text_bytes.offsets] = is_hard_boundary[spans] = True
    is_boundary = _find_run_boundaries(text_bytes.values, is_hard_boundary)
    _adjust_contraction_boundaries(text_bytes.values, is_hard_boundary, is_boundary)
    is_boundary[concat_ranges(spans[:, 0] + 1, spans[:, 1] - spans[:, 0] - 1)] = False
    boundaries = np.flatnonzero(is_boundary)
    return Ragged(text_bytes.values, boundaries).to_binary(), np.searchsorted(
        boundaries, text_bytes.offsets
    )


def encode_by_pretokens(
    texts: pa.Array,
    special_tokens: Collection[bytes],
    encode: Callable[[pa.Array], Ragged],
) -> Ragged:
    """Return the token IDs of each text, deduplicating pre-tokens before passing them to ``encode``."""
    pretokens, offsets = pretokenize_texts(texts, special_tokens)
    dict_encoded = pretokens.dictionary_encode()
    return encode(dict_encoded.dictionary).take(dict_encoded.indices).joined(offsets)


def _find_special_token_spans(
    text_bytes: Ragged, special_tokens: Collection[bytes]
) -> np.ndarray:
    """Return the start and end offsets of every special token, preferring the longest match at each position."""
    data, spans = text_bytes.values.tobytes(), []
    if present_tokens := [token for token in special_tokens if token in data]:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(present_tokens, key=len, reverse=True)))
        )
        spans = [
            match.span()
            for bounds in pairwise(text_bytes.offsets)
            for match in pattern.finditer(data, *bounds)
        ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _find_run_boundaries(data: np.ndarray, is_hard_boundary: np.ndarray) -> np.ndarray:
    """Return a mask of hard boundaries and positions where the character class changes.

    The last whitespace character before another run is split off. If it is a space, it becomes that run's prefix.
    """
    char_classes = classify_bytes(data, _classify_character)
    is_boundary = is_hard_boundary.copy()
    is_class_change = char_classes[1:] != char_classes[:-1]
    is_whitespace_end = (
        is_class_change & (char_classes[:-1] == _SPACE) & ~is_hard_boundary[1:-1]
    )
    is_boundary[1:-1] |= is_class_change & ~(
        is_whitespace_end & (data[:-1] == ord(" "))
    )
    is_boundary[:-2] |= is_whitespace_end & (data[:-1] < 0x80)
    multibyte_ends = np.flatnonzero(is_whitespace_end & (data[:-1] >= 0x80))
    # Non-ASCII whitespace takes two or three bytes in UTF-8.
    is_boundary[
        multibyte_ends - np.where(is_character_start(data[multibyte_ends - 1]), 1, 2)
    ] = True
    return is_boundary


def _adjust_contraction_boundaries(
    data: np.ndarray, is_hard_boundary: np.ndarray, is_boundary: np.ndarray
) -> None:
    """Move the boundary after a pre-token's leading apostrophe to the end of its contraction, if any, in place."""
    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_hard_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = False, True
