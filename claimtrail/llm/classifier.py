"""Document quality scoring with a k-nearest-neighbour classifier over latent semantic analysis (LSA) vectors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from claimtrail.llm.batches import Columns, add_columns, map_slices
from claimtrail.llm.frames import (
    select_id_and_text,
    text_column,
    make_unique_column_name,
)
from claimtrail.llm.ragged import Ragged
from claimtrail.llm.vectors import normalize_rows
from claimtrail.llm.words import CHARACTER_CLASSES, TokenizedTexts
from claimtrail.relational.ordering import first_per_key

_WORD_HASH_BUCKETS = 512
_REPEAT_WIDTHS = (2, 4)
_BLOCK_DOCUMENTS = 128


def compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per text, containing the square roots of its relative term frequencies.

    The feature groups are hashed words, character class bigrams, and repeated versus new word n-grams for several
    values of n. The square root dampens frequent terms and gives each group unit L2 norm.
    """
    words = TokenizedTexts(texts)
    class_count = len(CHARACTER_CLASSES)
    classes = words.character_classes()
    prev_classes = np.roll(classes.values, 1)
    prev_classes[classes.offsets[:-1][classes.lengths > 0]] = CHARACTER_CLASSES.index(
        "line_break"
    )
    feature_groups = [
        Ragged(
            (words.hashes % _WORD_HASH_BUCKETS).astype(np.int64), words.offsets
        ).histograms(_WORD_HASH_BUCKETS),
        Ragged(prev_classes * class_count + classes.values, classes.offsets).histograms(
            class_count**2
        ),
    ]
    for ngram_size in _REPEAT_WIDTHS:
        repeat_counts = np.bincount(
            words.owners[words.recurrences(ngram_size)[0]], minlength=len(texts)
        )
        feature_groups.append(
            np.column_stack([repeat_counts, words.counts - repeat_counts])
        )
    return (
        np.hstack([normalize_rows(np.sqrt(counts)) for counts in feature_groups])
        * (words.counts > 0)[:, None]
    )


@dataclass(frozen=True)
class NeighbourModel:
    """A fitted k-NN model: the LSA ``projection``, and the unit ``vectors`` and ``labels`` of the training examples."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def scores(self, texts: pa.Array, n_neighbours: int) -> np.ndarray:
        """Return the mean label of each text's nearest neighbours, weighted by cosine similarity."""
        features = compute_term_weights(texts)
        scores = np.full(len(texts), self.labels.mean() if len(self.labels) else 0.5)
        for start in range(0, len(texts) if len(self.labels) else 0, _BLOCK_DOCUMENTS):
            block = slice(start, start + _BLOCK_DOCUMENTS)
            cosines = normalize_rows(features[block] @ self.projection) @ self.vectors.T
            kth = max(len(self.labels) - n_neighbours, 0)
            # The tolerance includes every example tied with the k-th neighbour, despite floating-point rounding.
            threshold = np.partition(cosines, kth, axis=1)[:, kth, None] - 1e-12
            rows, cols = np.nonzero(cosines > np.maximum(threshold, 0))
            weights = cosines[rows, cols]
            total, positive = (
                np.bincount(rows, w, len(cosines))
                for w in (weights, weights * self.labels[cols])
            )
            np.divide(positive, total, out=scores[block], where=total > 0)
        return np.where(features.any(axis=1), scores, 0.0)


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 4096,
    dimensions: int = 48,
) -> NeighbourModel:
    """Fit a k-NN model on the labelled documents, using truncated SVD to learn the latent space.

    At most ``max_examples`` documents are sampled by id hash, which bounds the data collected and broadcast.
    Labels other than 0 and 1 are ignored, as are labels for documents that are missing or have no words.
    Multiple labels for the same document are averaged.
    """
    texts = select_id_and_text(documents)
    valid_df = labels.select(
        "doc_id", col(label_col).cast("double").alias("label")
    ).where(col("label").isin(0, 1))
    sampled_labels = (
        valid_df.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .join(texts, "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )

    def extract_features(batch: pa.RecordBatch) -> Columns:
        features = compute_term_weights(batch["text"])
        has_words = features.any(axis=1)
        return *batch.select(["doc_id", "label"]).filter(has_words).columns, list(
            features[has_words]
        )

    labelled_df = texts.join(broadcast(sampled_labels), "doc_id")
    features_df = map_slices(
        labelled_df, extract_features, "id long, label double, terms array<double>"
    )
    examples = first_per_key(features_df, ["id"], ["terms"]).toArrow().sort_by("id")
    if not len(examples):
        return NeighbourModel(np.zeros((0, 0)), np.zeros((0, 0)), np.zeros(0))
    features = np.stack(examples["terms"].to_numpy())
    _, eigenvectors = np.linalg.eigh(features.T @ features)
    projection = eigenvectors[:, -min(dimensions, len(features)) :].copy()
    return NeighbourModel(
        projection, normalize_rows(features @ projection), examples["label"].to_numpy()
    )


def score_quality(
    documents: DataFrame,
    model: NeighbourModel,
    n_neighbours: int = 5,
    name: str = "score",
) -> DataFrame:
    """Add a column ``name`` with the estimated probability of label 1, based only on the full ``text``.

    The neighbour search is exact: every document is compared with every training example. A text that is null or
    has no words scores 0. A text with no similar examples gets the mean label, or 0.5 if the model has no examples.
    """
    model_bc = documents.sparkSession.sparkContext.broadcast(model)
    return add_columns(
        documents,
        lambda batch: [model_bc.value.scores(batch["text"], n_neighbours)],
        f"{name} double",
        text_column(),
    )


def filter_by_quality_score(
    documents: DataFrame, model: NeighbourModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose `score_quality` score is at least ``min_score``, with their columns unchanged."""
    score_col = make_unique_column_name(documents)
    return (
        score_quality(documents, model, name=score_col)
        .where(col(score_col) >= min_score)
        .drop(score_col)
    )
