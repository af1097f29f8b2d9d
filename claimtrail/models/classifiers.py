"""Spark ML classifiers over rows with a ``label`` and an array of text ``tokens``.

Feature hashing avoids building a vocabulary and handles unseen values. Duplicate examples are aggregated
into one weighted row before fitting, so the cost of each optimizer iteration scales with the number of
distinct examples rather than the total row count.
"""

import warnings

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, SQLTransformer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count

from claimtrail.sources.storage import materialize

_HASH_BUCKETS = 1 << 15


def _build_hasher() -> HashingTF:
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=_HASH_BUCKETS, binary=True
    )


def _aggregate_examples(examples: DataFrame) -> DataFrame:
    """Aggregate duplicate examples into weighted rows, sorted so that the fit is independent of input order."""
    weighted = examples.groupBy("tokens", "label").agg(
        count("*").cast("double").alias("weight")
    )
    return materialize(weighted.sortWithinPartitions("tokens", "label"))


def fit_binary(
    examples: DataFrame, shrinkage: float = 3.0, max_passes: int = 1000
) -> PipelineModel:
    """Fit a logistic regression to labels of 0 and 1.

    ``shrinkage`` sets the L2 penalty, which pulls the coefficients of rare tokens toward zero and matters less
    with more examples. One empty example per label acts as a prior, so a missing class or empty input still fits.
    Training stops when the loss converges. ``max_passes`` is only a safety limit, and reaching it emits a warning.
    """
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        array().cast("array<string>").alias("tokens"),
        col("id").cast("int").alias("label"),
    )
    weighted = _aggregate_examples(
        examples.select("tokens", "label").unionByName(prior)
    )
    (total_weight,) = weighted.agg(F.sum("weight")).first()
    regression = LogisticRegression(
        weightCol="weight",
        regParam=shrinkage / total_weight,
        standardization=False,
        maxIter=max_passes,
        tol=1e-4,
    )
    model = Pipeline(stages=[_build_hasher(), regression]).fit(weighted)
    if model.stages[-1].summary.totalIterations >= max_passes:
        warnings.warn(
            f"The logistic regression had not converged after {max_passes} passes",
            stacklevel=2,
        )
    return model


def with_probability(df: DataFrame, model: PipelineModel, output_col: str) -> DataFrame:
    """Replace ``tokens`` with the positive-class probability from a `fit_binary` model."""
    return (
        model.transform(df)
        .select(*df.columns, vector_to_array("probability")[1].alias(output_col))
        .drop("tokens")
    )


def fit_categories(examples: DataFrame, smoothing: float = 0.01) -> PipelineModel:
    """Fit a single-pass naive Bayes classifier to string labels. With no examples, the model predicts null."""
    weighted = _aggregate_examples(examples)
    if weighted.isEmpty():
        return PipelineModel(
            [
                SQLTransformer(
                    statement="SELECT *, CAST(NULL AS STRING) AS category FROM __THIS__"
                )
            ]
        )
    indexer = StringIndexer(
        inputCol="label", outputCol="label_index", stringOrderType="alphabetAsc"
    ).fit(weighted)
    stages = [
        _build_hasher(),
        NaiveBayes(labelCol="label_index", weightCol="weight", smoothing=smoothing),
        IndexToString(
            inputCol="prediction", outputCol="category", labels=indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(indexer.transform(weighted))


def with_category(df: DataFrame, model: PipelineModel, output_col: str) -> DataFrame:
    """Replace ``tokens`` with the label predicted by a `fit_categories` model."""
    return (
        model.transform(df)
        .select(*df.columns, col("category").alias(output_col))
        .drop("tokens")
    )
