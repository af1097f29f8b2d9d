"""Shingle sets, one-permutation MinHash signatures and LSH banding."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimtrail.llm.ragged import Ragged, lengths_to_offsets, concat_ranges, run_offsets
from claimtrail.llm.words import TokenizedTexts, splitmix64, window_hashes

_PROBE_BATCH_SIZE = 1 << 16


def build_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words yields a single shingle of all its words, or none if it has no words.
    """
    words = TokenizedTexts(pc.ascii_lower(texts))
    # Pad short texts with blank words so that each has one window.
    lengths = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    offsets = lengths_to_offsets(lengths)
    counts = np.maximum(lengths - width + 1, 0)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes
    shingles = Ragged(
        window_hashes(padded, width)[concat_ranges(offsets[:-1], counts)],
        lengths_to_offsets(counts),
    )
    for row in shingles:
        row.sort()
    distinct = run_offsets(shingles.values, shingles.owners())[:-1]
    return Ragged(
        shingles.values[distinct], np.searchsorted(distinct, shingles.offsets)
    )


def compute_minhash_signatures(sets: Ragged, bins: int) -> np.ndarray:
    """Return one signature per set: its minimum hash in each of ``bins`` partitions of the hash space.

    Each empty bin probes other bins in its own pseudorandom order, the same for every set, and copies the first
    non-empty one (Shrivastava, "Optimal densification for fast and accurate minwise hashing", 2017). Two sets
    then match in each bin with probability equal to their Jaccard similarity.
    """
    flat_indices = sets.owners() * bins + (sets.values % bins).astype(np.int64)
    min_hashes = np.full(len(sets) * bins, np.iinfo(np.uint64).max)
    np.minimum.at(min_hashes, flat_indices, sets.values)
    is_filled = np.zeros(len(min_hashes), bool)
    is_filled[flat_indices] = True

    empty = np.flatnonzero(~is_filled & np.repeat(sets.lengths > 0, bins))
    n_attempts = 0
    while len(empty):
        attempts = np.arange(
            n_attempts,
            n_attempts + min(n_attempts + 1, max(_PROBE_BATCH_SIZE // len(empty), 1)),
        )
        probe_bins = (
            splitmix64(attempts * bins + np.arange(bins)[:, None]) % bins
        ).astype(np.int64)
        probes = probe_bins[empty % bins] + (empty - empty % bins)[:, None]
        source_indices = probes[np.arange(len(empty)), is_filled[probes].argmax(axis=1)]
        min_hashes[empty] = min_hashes[source_indices]
        empty = empty[~is_filled[source_indices]]
        n_attempts = n_attempts + len(attempts)
    return min_hashes.reshape(-1, bins)


def compute_lsh_buckets(sets: Ragged, bands: int, band_rows: int) -> np.ndarray:
    """Return each set's LSH bucket per band. Sets share a bucket when they match in all of the band's bins."""
    salted = splitmix64(
        compute_minhash_signatures(sets, bands * band_rows)
        + splitmix64(np.arange(bands * band_rows))
    )
    return salted.reshape(-1, bands, band_rows).sum(axis=2).view(np.int64)
