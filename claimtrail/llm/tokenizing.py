"""Tokenization with the tokenizers library, using a cache to avoid re-encoding repeated words."""

import codecs
import json
import os
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Encoding, Tokenizer

from claimtrail.llm.byte_level import (
    BYTE_TO_UNICODE,
    encode_by_pretokens,
    is_plain_byte_level,
    get_special_token_ids,
)
from claimtrail.llm.ragged import Ragged, lengths_to_offsets

_WORDS_PER_CALL = 256
_MAX_CACHED_WORDS = 1 << 19
_MAX_CACHED_WORD_BYTES = 32


class LibraryEncoder:
    """Encodes texts to match the tokenizers library, without added special tokens, truncation or padding.

    For a plain byte-level tokenizer, the library's model encodes each distinct pre-token once, and the results go
    into a bounded cache. Any other tokenizer receives the full texts.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        config = json.loads(definition)
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_pretokens = is_plain_byte_level(config)
        self._specials = get_special_token_ids(config)
        self._model = Tokenizer(self._tokenizer.model)
        vocabulary = self._tokenizer.get_vocab()
        self.id_count = max(vocabulary.values()) + 1
        self._token_bytes = np.zeros(self.id_count, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._known = {
            token: np.int32(token_id).tobytes()
            for token, token_id in self._specials.items()
        }

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the 32-bit token ids of each text. Nulls are treated as empty strings."""
        if self._by_pretokens:
            return encode_by_pretokens(texts, self._specials, self._recall)
        return _extract_token_ids(
            self._tokenizer.encode_batch_fast(
                pc.fill_null(texts, "").to_pylist(), add_special_tokens=False
            )
        )

    def _recall(self, pretokens: pa.Array) -> Ragged:
        words = pretokens.to_numpy(zero_copy_only=False).tolist()
        encodings = list(map(self._known.get, words))
        cache_misses = [i for i, encoding in enumerate(encodings) if encoding is None]
        new_encodings = (
            self._merge([words[i] for i in cache_misses])
            .to_binary()
            .to_numpy(zero_copy_only=False)
        )
        for i, encoding in zip(cache_misses, new_encodings):
            encodings[i] = encoding
            if (
                len(self._known) < _MAX_CACHED_WORDS
                and len(words[i]) <= _MAX_CACHED_WORD_BYTES
            ):
                self._known[words[i]] = encoding
        packed = Ragged.of_bytes(pa.array(encodings, pa.binary()))
        return Ragged(packed.values.view(np.int32), packed.offsets // 4)

    def _merge(self, words: list[bytes]) -> Ragged:
        """Encode words in batches, then use token byte lengths to split the ids by word."""
        unicode_words = [
            codecs.charmap_decode(word, "strict", BYTE_TO_UNICODE)[0] for word in words
        ]
        batches = [
            unicode_words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(words), _WORDS_PER_CALL)
        ]
        ids = _extract_token_ids(
            self._model.encode_batch_fast(
                batches, is_pretokenized=True, add_special_tokens=False
            )
        ).values
        word_offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64))
        return Ragged(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), word_offsets),
        )


def _extract_token_ids(encodings: list[Encoding]) -> Ragged:
    ids = np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), np.int32
    )
    return Ragged(ids, lengths_to_offsets(np.fromiter(map(len, encodings), np.int64)))


@dataclass(frozen=True)
class SharedTokenizer:
    """A tokenizer definition to broadcast to workers.

    All tasks of a step on the same worker share the `encoder`. The encoder and its word cache are released with the
    broadcast once the worker moves on to another step.
    """

    definition: str

    @cached_property
    def encoder(self) -> LibraryEncoder:
        """The encoder, initialized lazily in the process that uses it."""
        return LibraryEncoder(self.definition)
