"""A word-level suffix tree, truncated at a fixed depth and built as independent subtrees.

Each suffix is encoded with a four-bit code per word to reduce shuffle size. Its last edge is a 64-bit hash of all
its words, which separates different suffixes whose codes collide. A subtree is stored as its sorted leaves and the
longest common prefix (LCP) lengths of adjacent leaves, so an internal node is a contiguous run of leaves.
"""

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from claimtrail.llm.words import TokenizedTexts, splitmix64, window_hashes


def leaf_dtype(depth: int) -> np.dtype:
    """Return the dtype of a leaf: a ``path`` encoding ``depth`` words, their document and their start position."""
    return np.dtype(
        [("path", f"S{depth // 2 + 8}"), ("doc_id", "<i8"), ("position", "<i4")]
    )


def to_byte_matrix(strings: np.ndarray) -> np.ndarray:
    """Convert fixed-width strings or records to the rows of a byte matrix."""
    return np.ascontiguousarray(strings).view(np.uint8).reshape(-1, strings.itemsize)


def build_suffix_leaves(passages: pa.RecordBatch, depth: int) -> np.ndarray:
    """Build a leaf for every suffix of at least ``depth`` words. Each passage's ``text`` begins at word ``start``."""
    words = TokenizedTexts(passages["text"])
    starts = words.windows(depth).values
    leaves = np.empty(len(starts), leaf_dtype(depth))
    rows = words.owners[starts]
    if len(starts):
        codes = (words.hashes >> 60).astype(np.uint8)
        code_pairs = sliding_window_view(codes[:-1] << 4 | codes[1:], depth - 1)[:, ::2]
        paths = np.hstack(
            [
                code_pairs[starts],
                to_byte_matrix(window_hashes(words.hashes, depth)[starts]),
            ]
        )
        leaves["path"] = paths.reshape(-1).view(leaves["path"].dtype)
        leaves["doc_id"] = passages["doc_id"].to_numpy()[rows]
        leaves["position"] = (passages["start"].to_numpy() - words.offsets[:-1])[
            rows
        ] + starts
    return leaves


@dataclass
class PrefixTable:
    """Lookup table of hot prefixes, which have too many suffixes for one subtree and must be extended.

    ``crowded`` maps each length in bytes to its sorted hot prefixes. A full path cannot be extended, so
    ``first_documents`` stores the minimum ``doc_id`` of each hot path.
    """

    crowded: dict[int, np.ndarray] = field(default_factory=dict)
    first_documents: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def locate(self, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign each leaf to a subtree, identified by the hash of its shortest non-hot prefix.

        Return those hashes, the indices of leaves with only hot prefixes, and the index of each one's longest prefix.
        """
        subtree_ids = np.zeros(len(leaves), np.uint64)
        pending = prefix_indices = np.arange(len(leaves))
        for length, hot_prefixes in self.crowded.items():
            prefixes = leaves["path"][pending].astype(f"S{length}")
            subtree_ids[pending] = splitmix64(
                to_byte_matrix(prefixes) @ splitmix64(np.arange(length))
            )
            prefix_indices = np.searchsorted(hot_prefixes, prefixes)
            is_hot = prefix_indices < np.searchsorted(hot_prefixes, prefixes, "right")
            pending = pending[is_hot]
            prefix_indices = prefix_indices[is_hot]
        return subtree_ids, pending, prefix_indices

    def deal(
        self, leaves: np.ndarray, num_groups: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Partition leaves so that each subtree stays in one group, and return the leaves and their group ids.

        Hot paths are salted across groups instead, with a sentinel leaf for the path's first document in each group.
        """
        subtree_ids, salted, path_indices = self.locate(leaves)
        subtree_ids[salted] = splitmix64(
            splitmix64(leaves["doc_id"][salted])
            + splitmix64(leaves["position"][salted])
        )
        group_ids = (subtree_ids % num_groups).astype(np.int64)
        _, unique_indices = np.unique(
            path_indices * num_groups + group_ids[salted], return_index=True
        )
        sentinels = leaves[salted[unique_indices]]
        sentinels["doc_id"] = self.first_documents[path_indices[unique_indices]]
        return np.concatenate([leaves, sentinels]), np.concatenate(
            [group_ids, group_ids[salted[unique_indices]]]
        )


class Subtrees:
    """The part of the suffix tree spanned by a set of leaves."""

    def __init__(self, leaves: np.ndarray) -> None:
        self.leaves = leaves[np.argsort(leaves["path"])]
        paths = to_byte_matrix(self.leaves["path"])
        differs = paths[1:] != paths[:-1]
        self.full_depth = paths.shape[1]
        self._branch_depths = np.where(
            differs.any(axis=1), differs.argmax(axis=1), self.full_depth
        )

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return the offsets of the runs of leaves that share a prefix of at least ``depth`` bytes."""
        return np.flatnonzero(
            np.concatenate([[True], self._branch_depths < depth, [True]])
        )

    def repeated_leaves(self) -> np.ndarray:
        """Return the leaves whose full path also occurs in a document with a smaller id."""
        node_offsets = self.nodes_at(self.full_depth)
        doc_ids = self.leaves["doc_id"]
        min_doc_ids = np.minimum.reduceat(doc_ids, node_offsets[:-1])
        return self.leaves[doc_ids > np.repeat(min_doc_ids, np.diff(node_offsets))]
