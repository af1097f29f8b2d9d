"""The vocabulary and merge rules of a byte-level BPE tokenizer."""

import heapq
import json
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa

from claimtrail.llm.byte_level import (
    BYTE_TO_UNICODE,
    is_plain_byte_level,
    get_special_token_ids,
)
from claimtrail.llm.ragged import Ragged, run_offsets

SHORT_WORD_BYTES = 64


class MergeRules:
    """Byte-level BPE encoder and decoder. Encoding merges the lowest-ranked pair first, leftmost on ties."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        if not is_plain_byte_level(config):
            raise ValueError(
                "Only byte-level BPE tokenizers without normalization are supported"
            )
        vocabulary = config["model"]["vocab"]
        self.specials = get_special_token_ids(config)
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        self._rank_of = {
            vocabulary[left] << 32 | vocabulary[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        self._no_merge = len(merges)
        self._pairs = pd.Index(np.fromiter(self._rank_of, np.int64))
        self._pair_ranks = np.array([*self._rank_of.values(), self._no_merge])
        self._merged_ids = np.array(
            [vocabulary[left + right] for left, right in merges], np.int64
        )
        self._byte_ids = np.array(
            [vocabulary[char] for char in BYTE_TO_UNICODE], np.int64
        )

        tokens = {
            token_id: bytes(map(BYTE_TO_UNICODE.index, token))
            for token, token_id in vocabulary.items()
        }
        tokens |= {token_id: token for token, token_id in self.specials.items()}
        # The last entry is an empty placeholder for out-of-vocabulary ids.
        self.tokens = pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 2)],
            pa.large_binary(),
        )

    def encode(self, words: Ragged) -> Ragged:
        """Encode each pre-token as token ids."""
        short_indices = np.flatnonzero(words.lengths <= SHORT_WORD_BYTES)
        short_words = words.take(short_indices)
        parts = self._merge_together(
            short_indices[short_words.owners()], self._byte_ids[short_words.values]
        )
        for word_idx in np.flatnonzero(words.lengths > SHORT_WORD_BYTES):
            ids = self._merge_alone(self._byte_ids[words[word_idx]].tolist())
            parts.append((np.full(len(ids), word_idx), np.array(ids)))
        merged = Ragged.gathered(parts, len(words))
        return Ragged(merged.values.astype(np.int32), merged.offsets)

    def decode(self, ids: Ragged) -> list[str]:
        """Decode each row of token ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        unknown_id = len(self.tokens) - 1
        lookup_ids = np.where(
            (ids.values >= 0) & (ids.values < unknown_id), ids.values, unknown_id
        ).astype(np.int32)
        texts = Ragged.of_bytes(self.tokens.take(lookup_ids)).joined(ids.offsets)
        return [text.tobytes().decode(errors="replace") for text in texts]

    def _ranks_at(
        self, positions: np.ndarray, word_idx: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair starting at each position."""
        next_pos = np.minimum(positions + 1, len(ids) - 1)
        ranks = self._pair_ranks[
            self._pairs.get_indexer(ids[positions] << 32 | ids[next_pos])
        ]
        return np.where(
            (next_pos > positions) & (word_idx[next_pos] == word_idx[positions]),
            ranks,
            self._no_merge,
        )

    def _merge_together(
        self, word_idx: np.ndarray, ids: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Run vectorized BPE, applying one merge per word per iteration and emitting words with no merges left."""
        finished = [(word_idx[:0], ids[:0])]
        ranks = self._ranks_at(np.arange(len(ids)), word_idx, ids)
        while len(ids):
            offsets = run_offsets(word_idx)
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ids)), offsets[:-1]
            )
            can_merge = best_pairs >> 32 != self._no_merge
            is_active = np.repeat(can_merge, np.diff(offsets))
            finished.append((word_idx[~is_active], ids[~is_active]))
            positions = best_pairs[can_merge] & 0xFFFFFFFF
            ids[positions], is_active[positions + 1] = (
                self._merged_ids[ranks[positions]],
                False,
            )
            ranks[positions] = ranks[positions - 1] = -1
            word_idx = word_idx[is_active]
            ids = ids[is_active]
            ranks = ranks[is_active]
            stale_positions = np.flatnonzero(ranks < 0)
            ranks[stale_positions] = self._ranks_at(stale_positions, word_idx, ids)
        return finished

    def _merge_alone(self, ids: list[int]) -> list[int]:
        """Run BPE on one long word in O(n log n) using a min-heap of pairs. Removed positions are marked with -1."""
        ids.append(-1)
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(ids)))
        heap = []

        def get_rank(pos: int) -> int | None:
            return (
                None
                if ids[pos] < 0
                else self._rank_of.get(ids[pos] << 32 | ids[next_pos[pos]])
            )

        def push_pair(pos: int) -> None:
            if (rank := get_rank(pos)) is not None:
                heapq.heappush(heap, (rank, pos))

        for pos in range(len(ids)):
            push_pair(pos)
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) == rank:
                removed_pos = next_pos[pos]
                ids[pos], ids[removed_pos] = int(self._merged_ids[rank]), -1
                next_pos[pos], prev_pos[next_pos[removed_pos]] = (
                    next_pos[removed_pos],
                    pos,
                )
                push_pair(pos)
                push_pair(prev_pos[pos])
        return [token_id for token_id in ids if token_id >= 0]


@lru_cache(maxsize=1)
def load_merge_rules(definition: str) -> MergeRules:
    """Parse merge rules from a tokenizer JSON string. The result is cached across all tasks on a worker."""
    return MergeRules(definition)
