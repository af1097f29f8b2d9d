"""Vectorized word tokenization, n-gram hashing and character classification for batches of text."""

import unicodedata
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa

from claimtrail.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

CHARACTER_CLASSES = (
    "lower",
    "upper",
    "digit",
    "space",
    "line_break",
    "stop",
    "punctuation",
    "symbol",
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers with the bijective SplitMix64 mixing function, using its published constants."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def reduce_sliding_windows(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining subwindows that double in size and may overlap."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash for each sliding window of ``width`` word hashes."""
    return reduce_sliding_windows(
        hashes, width, lambda left, right: splitmix64(left) + right
    )


def classify_bytes(data: np.ndarray, classify: Callable[[str], int]) -> np.ndarray:
    """Label each byte of UTF-8 text with the class of the character it belongs to."""
    ascii_classes = bytes(classify(chr(code_point)) for code_point in range(128))
    classes = np.frombuffer(
        bytearray(data).translate(ascii_classes.ljust(256, b"\0")), np.uint8
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    if len(non_ascii):
        # Each malformed byte is decoded and classified as a lone surrogate.
        text = data[non_ascii].tobytes().decode(errors="surrogateescape")
        code_points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        class_and_size = np.zeros((2, code_points.max() + 1), np.uint8)
        for character in map(chr, np.flatnonzero(np.bincount(code_points))):
            class_and_size[:, ord(character)] = classify(character), len(
                character.encode(errors="surrogateescape")
            )
        classes[non_ascii] = np.repeat(*class_and_size[:, code_points])
    return classes


def is_character_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return data & 0xC0 != 0x80


def _get_character_class(character: str) -> str:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return "upper" if category in ("Lu", "Lt") else "lower"
    if character.isspace():
        return "line_break" if character in "\r\n" else "space"
    if character in ".,。，、":
        return "stop"
    if category[0] == "P" and character not in "#*%&@/\\_":
        return "punctuation"
    return "digit" if category[0] == "N" else "symbol"


class TokenizedTexts:
    """A batch of texts split into words, indexed consecutively across the batch. A null text has no words.

    Word ``i`` is ``texts.values[starts[i]:ends[i]]``. Text ``t`` has ``counts[t]`` words starting at ``offsets[t]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.texts = Ragged.of_bytes(texts)
        data = self.texts.values
        padded_mask = np.zeros(len(data) + 2, bool)
        padded_mask[1:-1] = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        prev_in_word = padded_mask[:-1]
        next_in_word = padded_mask[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[self.texts.offsets] = True
        self.in_word = padded_mask[1:-1]
        self.starts = np.flatnonzero(is_boundary & next_in_word)
        self.ends = np.flatnonzero(is_boundary & prev_in_word)
        self.offsets = np.searchsorted(self.starts, self.texts.offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed in eight-byte blocks."""
        padded = np.append(self.texts.values, np.zeros(8, np.uint8))
        block_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = splitmix64(
            block_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)

        long_words = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_blocks)
        offset = 8 * concat_ranges(1, extra_blocks)
        blocks = (
            block_view[self.starts[word_idx] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
        )
        hashes[long_words] += Ragged(
            splitmix64(splitmix64(blocks) + offset.view(np.uint64)),
            lengths_to_offsets(extra_blocks),
        ).sums(np.uint64)
        return splitmix64(hashes)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        return Ragged(
            self.texts.values[self.in_word], lengths_to_offsets(self.ends - self.starts)
        ).to_strings()

    def windows(self, width: int) -> Ragged:
        """Return the starting word index of every ``width``-word n-gram, grouped by text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return Ragged(
            concat_ranges(self.offsets[:-1], counts), lengths_to_offsets(counts)
        )

    def character_classes(self) -> Ragged:
        """Return each character's index into `CHARACTER_CLASSES`, grouped by text."""
        classes = classify_bytes(
            self.texts.values,
            lambda character: CHARACTER_CLASSES.index(_get_character_class(character)),
        )
        is_start = is_character_start(self.texts.values)
        continuation_counts = np.searchsorted(
            np.flatnonzero(~is_start), self.texts.offsets
        )
        return Ragged(classes[is_start], self.texts.offsets - continuation_counts)

    def recurrences(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return paired start indices of duplicate n-grams within a text. ``k`` occurrences yield ``k - 1`` pairs."""
        starts = self.windows(width).values
        keys = window_hashes(self.hashes, width)[starts] + self.owners[starts].view(
            np.uint64
        )
        order = np.argsort(keys)
        keys = keys[order]
        duplicates = np.flatnonzero(keys[1:] == keys[:-1])
        return starts[order[duplicates]], starts[order[duplicates + 1]]
