"""Risk models for booking cancellations and late invoice payments.

Both are logistic regressions on a few features plus a target encoding of the partner. Features are
quantized, so a single aggregation reduces any amount of history to exact counts per combination of bins,
and the optimizer iterates over those weighted rows only. This also makes training deterministic.
"""

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partnerledger.functions.rules import status_is
from partnerledger.operators.joins import lookup_join
from partnerledger.operators.rows import union_by_name
from partnerledger.policy import DEFAULT_POLICY, TODAY, Policy
from partnerledger.sources.ledger import Ledger
from partnerledger.sources.scratch import materialize

# Smoothing pseudo-count: shrinks the positive rate of partners with little history toward the global rate.
PRIOR_CASES = 10


def cancellation_risk_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    score_from: date = TODAY.replace(month=1, day=1),
) -> DataFrame:
    """Train on canceled and completed bookings before ``score_from`` and score all bookings from that date on.

    The features are booking lead time and expected revenue. The model's AUC is exported
    alongside that of a baseline that ranks by lead time only.
    """
    ledger = Ledger(spark, data_dir, out_dir)
    lead_days = F.coalesce(
        F.datediff("service_date", F.to_date("reported_date")), F.lit(0)
    )
    samples = ledger["bookings"].withColumns(
        {
            "label": F.when(status_is("canceled", "completed"), status_is("canceled")),
            "scored": F.col("service_date") >= score_from,
        }
    )
    features = {
        "lead_time": _quantize(
            F.signum(lead_days) * F.sqrt(F.abs(lead_days)), -4, 32, 0.25
        ),
        "size": _quantize_log_amount("expected_net_revenue"),
    }
    scores = _train_and_score(
        ledger,
        "cancellation_risk_model",
        samples,
        "booking_id",
        features,
        baseline=lead_days,
    )
    return scores.toDF("booking_id", "partner_id", "was_canceled", "cancel_probability")


def late_payment_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = TODAY,
    score_from: date = TODAY.replace(month=1, day=1),
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Train on invoices due before ``score_from`` and score the rest for the risk of exceeding the grace period.

    The features are invoice amount and payment term length. The model's AUC is exported
    alongside that of a baseline that ranks by each partner's late payment rate only.
    """
    ledger = Ledger(spark, data_dir, out_dir)
    is_late = status_is("sent") | (
        F.datediff(F.to_date("paid_date"), "due_date") > policy.payment_grace_days
    )
    grace_expired = F.col("due_date") < today - timedelta(policy.payment_grace_days)
    samples = (
        ledger["invoices"]
        .filter(status_is("sent", "paid"))
        .withColumns(
            {
                "label": F.when(grace_expired, is_late),
                "scored": F.col("due_date") >= score_from,
            }
        )
    )
    term_days = F.coalesce(
        F.datediff("due_date", F.to_date("created_at")),
        F.lit(policy.payment_term_hours // 24),
    )
    features = {
        "size": _quantize_log_amount("amount"),
        "term": _quantize(term_days, 0, 60, 3),
    }
    scores = _train_and_score(
        ledger,
        "late_payment_model",
        samples,
        "invoice_id",
        features,
        baseline=F.col("partner_share"),
    )
    return scores.toDF("invoice_id", "partner_id", "was_late", "late_probability")


def compute_ranking_auc(scores: DataFrame, score_columns: list[str]) -> DataFrame:
    """Compute the ROC AUC of each score column over the rows with a non-null ``label``.

    Scores are rounded to four decimals and pre-aggregated, so the window never processes individual rows.
    """
    labeled = scores.filter(F.col("label").isNotNull()).unpivot(
        "label", score_columns, "ranking", "score"
    )
    score_counts = labeled.groupBy("ranking", F.round("score", 4).alias("score")).agg(
        F.count_if("label").alias("positives"),
        F.count_if(~F.col("label")).alias("negatives"),
    )
    negatives_below = (
        F.sum("negatives").over(Window.partitionBy("ranking").orderBy("score"))
        - F.col("negatives") / 2
    )
    return (
        score_counts.withColumn("wins", F.col("positives") * negatives_below)
        .groupBy("ranking")
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            F.try_divide(
                F.try_divide(F.sum("wins"), F.sum("positives")), F.sum("negatives")
            ).alias("area_under_roc"),
        )
    )


def _train_and_score(
    ledger: Ledger,
    model_name: str,
    samples: DataFrame,
    key: str,
    features: dict[str, Column],
    baseline: Column,
) -> DataFrame:
    """Fit and export a model, reload it for scoring, and export its AUC on the scored samples."""
    train_df = samples.filter(~F.col("scored") & F.col("label").isNotNull())
    partner_stats = materialize(
        train_df.groupBy("partner_id").agg(
            F.count("*").alias("cases"), F.count_if("label").alias("positives")
        )
    )
    total, positives = (
        count or 0
        for count in partner_stats.agg(F.sum("cases"), F.sum("positives")).first()
    )

    def with_features(df: DataFrame, leave_one_out: bool) -> DataFrame:
        """Add the feature columns. Training rows use leave-one-out target encoding to avoid label leakage."""
        joined = lookup_join(df, partner_stats, "partner_id", "left").fillna(
            0, ["cases", "positives"]
        )
        excluded_count, excluded_positives = (
            (1, F.col("label").cast("int")) if leave_one_out else (0, 0)
        )
        prior = PRIOR_CASES * (positives + 1) / (total + 2)
        rate = (F.col("positives") - excluded_positives + prior) / (
            F.col("cases") - excluded_count + PRIOR_CASES
        )
        raw_rate = F.coalesce(
            F.try_divide("positives", "cases"), F.lit(positives / max(total, 1))
        )
        return joined.withColumns(
            features
            | {
                "record": _quantize(F.log(rate / (1 - rate)), -6, 6, 0.1),
                "partner_share": raw_rate,
            }
        )

    model = _fit_model(
        with_features(train_df, leave_one_out=True), [*features, "record"]
    )
    with ledger.commit(model_name) as commit:
        model_path = commit.export(model_name, model.save)
    predictions = PipelineModel.load(model_path).transform(
        with_features(samples.filter("scored"), leave_one_out=False)
    )
    probability = vector_to_array(F.col("probability"))[1]
    scores = materialize(
        predictions.select(
            key,
            "partner_id",
            "label",
            probability.alias("model"),
            baseline.cast("double").alias("baseline"),
        )
    )
    with ledger.commit(f"{model_name}_quality") as commit:
        commit.export(
            f"{model_name}_quality",
            compute_ranking_auc(scores, ["model", "baseline"]).write.json,
        )
    return scores.drop("baseline")


def _fit_model(train_df: DataFrame, features: list[str]) -> PipelineModel:
    """Fit on counts per bin combination. A synthetic row per class keeps single-class or empty data trainable."""
    synthetic_samples = train_df.sparkSession.range(2, numPartitions=1).select(
        F.col("id").alias("outcome"), *(F.lit(0.0).alias(name) for name in features)
    )
    samples = train_df.select(F.col("label").cast("bigint").alias("outcome"), *features)
    bin_counts = (
        union_by_name(samples, synthetic_samples).groupBy("outcome", *features).count()
    )
    sorted_counts = materialize(
        bin_counts.repartition(1).sortWithinPartitions("outcome", *features)
    )
    regression = LogisticRegression(
        labelCol="outcome", weightCol="count", regParam=1e-3, tol=1e-5
    )
    return Pipeline(
        stages=[VectorAssembler(inputCols=features, outputCol="features"), regression]
    ).fit(sorted_counts)


def _quantize(value: Column, low: float, high: float, step: float) -> Column:
    return F.rint(F.least(F.greatest(value, F.lit(low)), F.lit(high)) / step) * step


def _quantize_log_amount(amount_column: str) -> Column:
    return _quantize(F.log1p(F.greatest(amount_column, F.lit(0))), 0, 14, 0.25)
