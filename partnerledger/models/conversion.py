"""Predict how many bookings a partner should report from the leads it receives."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerledger.functions.dates import month_start
from partnerledger.policy import TODAY
from partnerledger.sources.tables import open_tables

# Magnitudes below this are treated as floating-point error.
EPSILON = 1e-9


def lead_conversion_model(
    spark: SparkSession,
    data_dir: str,
    *,
    score_from: date = TODAY.replace(month=1, day=1),
    min_months: int = 6
) -> DataFrame:
    """Regress each partner's reported bookings on its leads, and predict the months from ``score_from`` onward.

    A month far below its prediction suggests unreported bookings. All least-squares fits are computed
    in a single aggregation, so no partner's monthly rows need to be collected.
    """
    tables = open_tables(spark, data_dir)
    by_month = tables["bookings"].groupBy(
        "partner_id", month_start("reported_date").alias("month")
    )
    booking_counts = by_month.agg(F.count("*").alias("reported_bookings"))
    traffic = tables["monthly_traffic_reports"].withColumn(
        "month", month_start("report_month")
    )
    leads = traffic.filter(F.col("warm_leads_sent").isNotNull())
    monthly_stats = leads.join(booking_counts, ["partner_id", "month"], "left").fillna(
        {"reported_bookings": 0}
    )
    models = (
        monthly_stats.filter(F.col("report_month") < score_from)
        .groupBy("partner_id")
        .agg(
            F.count("*").alias("training_months"),
            (F.min("warm_leads_sent") < F.max("warm_leads_sent")).alias("leads_vary"),
            F.regr_intercept("reported_bookings", "warm_leads_sent").alias("intercept"),
            F.regr_slope("reported_bookings", "warm_leads_sent").alias("slope"),
        )
    )
    valid_models = models.filter(
        (F.col("training_months") >= min_months) & F.col("leads_vary")
    )
    intercept = F.col("intercept")
    slope = F.col("slope")
    return (
        monthly_stats.filter(F.col("report_month") >= score_from)
        .join(valid_models, "partner_id")
        .select(
            "partner_id",
            "report_month",
            "training_months",
            _snap_to_zero(intercept).alias("intercept"),
            _snap_to_zero(slope).alias("slope"),
            "warm_leads_sent",
            "reported_bookings",
            _snap_to_zero(intercept + slope * F.col("warm_leads_sent")).alias(
                "predicted_bookings"
            ),
        )
    )


def _snap_to_zero(value: Column) -> Column:
    return F.when(F.abs(value) < EPSILON, 0.0).otherwise(value)
