"""Model training and scoring jobs.

Each classifier job trains on the rows before ``holdout_from``, saves the model, and scores every row, so that
the holdout rows can be used for evaluation. With ``retrain=False`` it scores with the saved model instead.
"""

from collections.abc import Callable
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimtrail.defaults import REPORT_DATE
from claimtrail.functions.rules import null_as_false
from claimtrail.models import classifiers, examples
from claimtrail.models.latency import detect_latency_anomalies
from claimtrail.operators.matching import match_first_claims
from claimtrail.sources.inputs import Sources
from claimtrail.sources.outputs import Outputs, StoredModel


def _model(
    stored_model: StoredModel,
    rows: DataFrame,
    fit_fn: Callable[[DataFrame], PipelineModel],
    retrain: bool,
) -> PipelineModel:
    return (
        stored_model.save(fit_fn(rows.where(col("split") == examples.TRAIN)))
        if retrain
        else stored_model.load()
    )


def learned_patient_match_confidence(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    holdout_from: date = date(2025, 1, 1),
    retrain: bool = True,
) -> DataFrame:
    """Predict the match probability of every patient mapping with a classifier trained on staff decisions."""
    dataset = examples.build_patient_match_examples(
        Sources(spark, source_dir), holdout_from
    )
    model = _model(
        Outputs(spark, output_dir).model("patient_match_model"),
        dataset,
        classifiers.fit_binary,
        retrain,
    )
    return classifiers.with_probability(dataset, model, "match_probability")


def order_fulfillment_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    report_date: date = REPORT_DATE,
    holdout_from: date = date(2024, 12, 1),
    retrain: bool = True,
) -> DataFrame:
    """Predict which orders will be billed within 180 days, so that staff can follow up on at-risk orders early."""
    dataset = examples.build_order_outcome_examples(
        Sources(spark, source_dir), report_date, holdout_from
    )
    model = _model(
        Outputs(spark, output_dir).model("fulfillment_model"),
        dataset,
        classifiers.fit_binary,
        retrain,
    )
    return classifiers.with_probability(dataset, model, "fill_probability")


def claim_denial_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    report_date: date = REPORT_DATE,
    holdout_from: date = date(2025, 1, 1),
    retrain: bool = True,
) -> DataFrame:
    """Predict which equipment charges will be denied, to prioritize pending charges for denial management."""
    dataset = examples.build_charge_denial_examples(
        Sources(spark, source_dir), report_date, holdout_from
    )
    model = _model(
        Outputs(spark, output_dir).model("denial_model"),
        dataset,
        classifiers.fit_binary,
        retrain,
    )
    return classifiers.with_probability(dataset, model, "denial_probability")


def order_category_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    holdout_from: date = date(2025, 1, 1),
    retrain: bool = True,
) -> DataFrame:
    """Predict equipment categories from product descriptions and flag potentially miscategorized orders."""
    dataset = examples.build_order_category_examples(
        Sources(spark, source_dir), holdout_from
    )
    model = _model(
        Outputs(spark, output_dir).model("category_model"),
        dataset,
        classifiers.fit_categories,
        retrain,
    )
    return (
        classifiers.with_category(dataset, model, "predicted_category")
        .withColumnRenamed("label", "dme_category")
        .withColumn(
            "suspect", null_as_false(col("predicted_category") != col("dme_category"))
        )
    )


def latency_anomaly_detection(
    spark: SparkSession, source_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Fit a seasonal baseline of order-to-claim latency per facility and flag unusually fast or slow months."""
    return detect_latency_anomalies(
        match_first_claims(Sources(spark, source_dir), report_date), report_date
    )
