"""Operations on dense vectors stored as the rows of a matrix."""

import numpy as np
import pyarrow as pa


def to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert one or more equal-length lists to float64 rows, each scaled by a power of two to a magnitude near 1.

    Scaling preserves cosine similarity and avoids overflow or underflow when squaring extreme components.
    """
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def find_nearest_rows(
    query_ids: np.ndarray,
    queries: np.ndarray,
    row_ids: np.ndarray,
    rows: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query ids, row indices and cosine similarities for each query's top ``k`` rows, excluding itself.

    Rounding in a matrix product varies by position, so the product is only used to select candidates. These are
    rescored individually, so that equal vectors tie exactly and the smaller id wins regardless of position.
    """
    unit_rows = normalize_rows(rows)
    results = [(query_ids[:0], np.zeros(0, np.int64), np.zeros(0))]
    queries = normalize_rows(queries)
    approx_scores = np.where(
        query_ids[:, None] == row_ids, -np.inf, queries @ unit_rows.T
    )
    kth_index = max(len(row_ids) - k, 0)
    thresholds = np.partition(approx_scores, kth_index, axis=1)[:, kth_index] - 1e-9
    for query_id, query, is_candidate in zip(
        query_ids, queries, approx_scores > thresholds[:, None]
    ):
        candidates = np.flatnonzero(is_candidate)
        similarities = (unit_rows[candidates] * query).sum(axis=1)
        top_k = np.lexsort((row_ids[candidates], -similarities))[:k]
        results.append(
            (np.full(len(top_k), query_id), candidates[top_k], similarities[top_k])
        )
    return tuple(map(np.concatenate, zip(*results)))
