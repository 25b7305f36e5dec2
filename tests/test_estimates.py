"""Validate approximate aggregates against exact results and model predictions against holdout labels."""

import math

import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from partnerledger.models.risk import cancellation_risk_model, late_payment_model
from partnerledger.plans.bookings import approx_distinct_guests
from partnerledger.plans.finance import approx_payment_delay_quantiles
from tests.awkward import generate_edge_case_tables
from tests.support import (
    booking,
    get_export_path,
    read_export,
    extract,
    run_sql,
    values,
)

EXACT_GUESTS_SQL = r"""
    WITH stays AS (
        SELECT date_trunc('month', service_date)::DATE AS month,
               nullif(trim(regexp_replace(lower(guest_name), '[ \t\r\n]+', ' ', 'g'), ' '), '') AS guest
        FROM bookings WHERE status = 'completed'
    )
    SELECT month, count(*) AS stays, count(DISTINCT guest) AS guests,
           (SELECT count(DISTINCT guest) FROM stays past
            WHERE past.month BETWEEN stays.month - INTERVAL 11 MONTH AND stays.month) AS year_guests
    FROM stays GROUP BY month ORDER BY month
"""
EXACT_DELAYS_SQL = """
    SELECT date_trunc('month', sent_date)::DATE AS month,
           list_sort(list((epoch_us(paid_date) - epoch_us(sent_date)) // 1000000)) AS delays
    FROM invoices WHERE status = 'paid' AND paid_date >= sent_date GROUP BY 1 ORDER BY 1
"""
HOLDOUT_SQL_BY_MODEL = {
    cancellation_risk_model: """
        SELECT booking_id AS id, CASE status WHEN 'canceled' THEN true WHEN 'completed' THEN false END AS label,
               coalesce(service_date - reported_date::DATE, 0) AS baseline,
               avg(label::INT) FILTER (service_date < '2025-01-01') OVER () AS training_share
        FROM bookings QUALIFY service_date >= '2025-01-01' ORDER BY id
    """,
    late_payment_model: """
        SELECT invoice_id AS id,
               if(due_date < '2025-06-08', status = 'sent' OR paid_date::DATE > due_date + 7, NULL) AS label,
               avg(label::INT) FILTER (due_date < '2025-01-01') OVER () AS training_share,
               coalesce(avg(label::INT) FILTER (due_date < '2025-01-01') OVER (PARTITION BY partner_id),
                        training_share) AS baseline
        FROM invoices WHERE status IN ('sent', 'paid') QUALIFY due_date >= '2025-01-01' ORDER BY id
    """,
}


@pytest.fixture(params=["sample", "awkward"])
def folder(request, samples, awkward) -> str:
    return awkward if request.param == "awkward" else str(samples / "sf0.1")


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    ranks = scores[labels.notna()].rank()
    is_positive = labels.dropna().astype(bool)
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_guest_estimates_are_within_five_percent(spark, folder):
    exact = run_sql(EXACT_GUESTS_SQL, folder).to_pylist()
    for (month, stays, *estimates), expected in zip(
        values(approx_distinct_guests(spark, folder)), exact, strict=True
    ):
        assert (month, stays) == (expected["month"], expected["stays"])
        assert estimates == pytest.approx(
            [expected["guests"], expected["year_guests"]], rel=0.05, abs=2
        )


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    exact = run_sql(EXACT_DELAYS_SQL, folder).to_pylist()
    for (month, count, on_time, *estimates), expected in zip(
        values(approx_payment_delay_quantiles(spark, folder)), exact, strict=True
    ):
        delays = expected["delays"]
        assert (month, count, on_time) == (
            expected["month"],
            len(delays),
            sum(delay <= 72 * 3600 for delay in delays),
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert (
                estimate
                in delays[
                    max(math.floor((quantile - 0.005) * count) - 1, 0) : math.ceil(
                        (quantile + 0.005) * count
                    )
                ]
            )


@pytest.mark.parametrize("model", HOLDOUT_SQL_BY_MODEL)
def test_model_outperforms_baseline_on_holdout_set(spark, samples, out, model):
    data_dir = str(samples / "sf0.1")
    holdout = run_sql(HOLDOUT_SQL_BY_MODEL[model], data_dir)
    ids, _, labels, probabilities = zip(*values(model(spark, data_dir, out)))
    assert (list(ids), list(labels)) == (
        holdout["id"].to_pylist(),
        holdout["label"].to_pylist(),
    )

    scores = {
        "model": pd.Series(probabilities),
        "baseline": holdout["baseline"].to_pandas(),
    }
    auc_scores = {
        name: area_under_roc(score, pd.Series(labels)) for name, score in scores.items()
    }
    assert auc_scores["model"] > auc_scores["baseline"]
    assert scores["model"].between(0, 1).all()
    assert scores["model"].mean() == pytest.approx(
        holdout["training_share"][0].as_py(), abs=0.1
    )
    metrics = read_export(spark, out, f"{model.__name__}_quality")
    assert {row["ranking"]: row["area_under_roc"] for row in metrics} == pytest.approx(
        auc_scores, abs=1e-3
    )
    assert PipelineModel.load(str(get_export_path(spark, out, model.__name__))).stages


def test_scores_are_deterministic_and_free_of_label_leakage(spark, awkward, tmp_path):
    rows = generate_edge_case_tables()["bookings"]
    relabeled = [
        row | {"status": "canceled"} if row["service_date"] >= "2025-01-01" else row
        for row in reversed(rows)
    ]
    data_dirs = (awkward, extract(tmp_path, bookings=relabeled))
    original_scores, relabeled_scores = (
        values(
            cancellation_risk_model(spark, data_dir), "booking_id", "cancel_probability"
        )
        for data_dir in data_dirs
    )
    assert original_scores == relabeled_scores


def test_model_returns_default_probability_without_training_data(spark, tmp_path):
    scores_df = cancellation_risk_model(spark, extract(tmp_path, bookings=[booking(1)]))
    assert values(scores_df, "cancel_probability") == [pytest.approx(0.5)]
