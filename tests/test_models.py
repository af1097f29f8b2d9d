"""Tests for holdout accuracy, data leakage, and scoring with a saved model."""

import math
import random

import numpy as np
import pytest

from claimtrail.models.classifiers import fit_binary
from claimtrail.plans import predictions
from claimtrail.sql_definitions import build_sql_statement
from tests.support import (
    assert_same_rows,
    clinic,
    day,
    create_df,
    make_claim_line,
    moment,
    make_order,
    record,
    collect_sorted_rows,
    run_sql,
)

pytestmark = pytest.mark.filterwarnings(
    "error:The logistic regression had not converged"
)

# Reference SQL for each classifier's output, excluding the final probability column.
LABELLED_ROW_QUERIES = {
    "learned_patient_match_confidence": """
        SELECT crosswalk_id, patient_id, patient_key,
               CASE WHEN NOT manual THEN 'unlabelled' WHEN created_ts < '2025-01-01' THEN 'train' ELSE 'holdout' END,
               CASE WHEN manual THEN is_active::INT END
        FROM (SELECT *, upper(rtrim(match_method)) = 'MANUAL' AS manual FROM patient_crosswalk)
        SEMI JOIN patient USING (patient_id) SEMI JOIN dim_patient USING (patient_key)""",
    "order_fulfillment_model": f"""
        SELECT order_number, order_day,
               CASE WHEN order_day < '2024-12-01' THEN 'train' WHEN order_day < '2025-02-20' THEN 'holdout'
                    ELSE 'open' END,
               CASE WHEN order_day < '2025-02-20' THEN matched::INT END
        FROM ({build_sql_statement("first_claim_per_order")})""",
    "claim_denial_model": f"""
        SELECT transaction_id,
               CASE WHEN label IS NULL THEN 'open' WHEN service_date < '2025-01-01' THEN 'train' ELSE 'holdout' END,
               label
        FROM (SELECT *, CASE upper(rtrim(line_status)) WHEN 'DENIED' THEN 1 WHEN 'PAID' THEN 0 END AS label
              FROM ({build_sql_statement("equipment_claim_lines")}))
        WHERE upper(rtrim(transaction_type)) = 'CHARGE'""",
}


def compute_holdout_auc(scored_df) -> float:
    """Return the holdout ROC AUC: the probability that a positive row scores higher than a negative row."""
    rows = np.array(
        collect_sorted_rows(
            scored_df.where("split = 'holdout'"), "label", scored_df.columns[-1]
        )
    )
    negatives = np.sort(rows[rows[:, 0] == 0, 1])
    positives = rows[rows[:, 0] == 1, 1]
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.mean() / 2 / len(negatives)


@pytest.mark.parametrize(
    ("name", "least_auc"),
    [
        ("learned_patient_match_confidence", 0.95),
        ("order_fulfillment_model", 0.7),
        ("claim_denial_model", 0.7),
    ],
)
def test_classifier_meets_minimum_holdout_auc(spark, test_data, name, least_auc):
    assert (
        compute_holdout_auc(getattr(predictions, name)(spark, str(test_data / "sf0.1")))
        >= least_auc
    )


@pytest.mark.parametrize("name", LABELLED_ROW_QUERIES)
def test_scores_all_edge_case_rows_and_saved_model_reproduces_scores(
    spark, odd_dir, output_dir, name
):
    job = getattr(predictions, name)
    scored_rows = collect_sorted_rows(job(spark, odd_dir, output_dir))
    assert_same_rows(
        [row[:-1] for row in scored_rows],
        run_sql(odd_dir, LABELLED_ROW_QUERIES[name])[1],
    )
    assert all(0 < row[-1] < 1 for row in scored_rows)
    rescored_df = job(
        spark, odd_dir, output_dir, holdout_from=day("2000-01-01"), retrain=False
    )
    assert [row[-1] for row in collect_sorted_rows(rescored_df)] == [
        row[-1] for row in scored_rows
    ]


def test_holdout_labels_do_not_leak_into_training(spark, make_sources):
    def predict_probabilities(holdout_status: str):
        train_lines = [
            make_claim_line(
                key, day("2024-06-01"), line_status="Denied" if key < 3 else "Paid"
            )
            for key in range(10)
        ]
        holdout_lines = [
            make_claim_line(key, day("2025-01-01"), line_status=holdout_status)
            for key in range(10, 20)
        ]
        scored_df = predictions.claim_denial_model(
            spark, make_sources(**clinic(fact_transactions=train_lines + holdout_lines))
        )
        return collect_sorted_rows(scored_df, "transaction_id", "denial_probability")

    assert_same_rows(predict_probabilities("Paid"), predict_probabilities("Denied"))


def test_empty_training_set_yields_neutral_predictions(spark, make_sources, output_dir):
    tables = clinic(
        fact_transactions=[make_claim_line(1, day("2025-06-01"))],
        order_feed=[record(1, product_description="Bed")],
    )
    source_dir = make_sources(**tables)
    assert_same_rows(
        collect_sorted_rows(predictions.claim_denial_model(spark, source_dir)),
        [(1, "holdout", 0, 0.5)],
    )
    for retrain in (True, False):
        categories_df = predictions.order_category_model(
            spark, source_dir, output_dir, retrain=retrain
        )
        assert collect_sorted_rows(categories_df) == [
            ("O1", "holdout", "CPAP", None, False)
        ]


def test_category_model_has_low_holdout_error_rate(spark, test_data):
    holdout_df = predictions.order_category_model(
        spark, str(test_data / "sf0.01")
    ).where("split = 'holdout'")
    assert np.mean(collect_sorted_rows(holdout_df, "suspect")) <= 0.12


def test_flags_miscategorized_order_regardless_of_description_case(
    spark, make_sources, output_dir
):
    train_examples = [
        ("Knee brace", "Bracing"),
        ("Wrist brace", "Bracing"),
        ("CPAP unit", "CPAP"),
        ("", "CPAP"),
    ]
    feed = [
        record(
            key,
            f"O{key}",
            product_description=text,
            dme_category=category,
            order_date="2024-06-01 09:00:00",
        )
        for key, (text, category) in enumerate(train_examples)
    ]
    feed += [
        record(8, "misfiled", product_description="KNEE BRACE, unseen"),
        record(9, "undescribed"),
    ]
    source_dir = make_sources(order_feed=feed)
    for retrain in (True, False):
        scored_df = predictions.order_category_model(
            spark, source_dir, output_dir, retrain=retrain
        )
        assert collect_sorted_rows(scored_df.where("split = 'holdout'")) == [
            ("misfiled", "holdout", "CPAP", "Bracing", True)
        ]


def test_flags_injected_anomalies_but_not_slow_facilities_seasonality_or_recent_months(
    spark, make_sources
):
    rng = random.Random(6)
    anomaly_multipliers = {(2, day("2024-07-01")): 3.0, (3, day("2024-12-01")): 0.3}
    orders, lines = [], []
    for key in range(12_000):
        facility_id, order_date = key % 6, day("2024-03-01", rng.randrange(537))
        baseline_days = (25 if facility_id == 1 else 12) * math.exp(
            0.3 * math.cos(order_date.month * math.pi / 6)
        )
        latency_days = round(
            baseline_days
            * anomaly_multipliers.get((facility_id, order_date.replace(day=1)), 1)
            * rng.lognormvariate(0, 0.7)
        )
        orders.append(make_order(f"R{key}", str(order_date), key, facility_id))
        if day(str(order_date), latency_days) <= day("2025-08-19"):
            lines.append(
                make_claim_line(
                    key,
                    day(str(order_date), latency_days),
                    patient=key,
                    posted_ts=moment("2025-08-19"),
                )
            )
    tables = clinic(
        order_log=orders,
        fact_transactions=lines,
        facility=[
            {"facility_id": facility_id, "facility_state": "VA"}
            for facility_id in range(6)
        ],
        patient=[{"patient_id": key, "mrn": f"M{key}"} for key in range(len(orders))],
        dim_patient=[
            {"patient_key": key, "patient_number": f"M{key}"}
            for key in range(len(orders))
        ],
    )
    flagged_df = predictions.latency_anomaly_detection(
        spark, make_sources(**tables)
    ).where("verdict IN ('slow', 'fast')")
    assert collect_sorted_rows(flagged_df, "facility_id", "order_month", "verdict") == [
        (2, day("2024-07-01"), "slow"),
        (3, day("2024-12-01"), "fast"),
    ]


def test_anomaly_scores_are_finite_for_all_billed_months_in_edge_case_data(
    spark, odd_dir
):
    billed_months_sql = f"""
        SELECT facility_id, date_trunc('month', order_day)::DATE, count(*)
        FROM ({build_sql_statement("first_claim_per_order")})
        WHERE service_date <= '2025-08-19' GROUP BY ALL"""
    monthly_rows = collect_sorted_rows(
        predictions.latency_anomaly_detection(spark, odd_dir)
    )
    assert_same_rows(
        [row[:3] for row in monthly_rows], run_sql(odd_dir, billed_months_sql)[1]
    )
    assert all(math.isfinite(value) for row in monthly_rows for value in row[3:6])


def test_fit_warns_when_max_passes_is_reached_before_convergence(spark):
    examples = [([f"t{key % 7}"], int(key % 7 < 2)) for key in range(99)]
    with pytest.warns(UserWarning, match="not converged after 1 passes"):
        fit_binary(
            create_df(spark, examples, "tokens array<string>, label int"), max_passes=1
        )
