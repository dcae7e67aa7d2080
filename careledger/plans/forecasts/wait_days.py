"""Predict a request's wait time from its specialty, site and doctor.

The model is a hierarchy of median waits: overall, by specialty, by site within specialty, and by
doctor within site. Scoring shrinks each level's median towards its parent's estimate, weighted by
booking count, so rare or unseen values fall back to the parent level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.operators.joins import skew_left_join
from careledger.plans.appointments.inputs import clean_report
from careledger.plans.indicators.waits import select_bookings_with_wait

LEVELS = ("specialty_name", "site", "doctor_id")
# Per level, the booking count at which the median and the parent's estimate have equal weight.
_SHRINKAGE_WEIGHTS = (2, 20, 40)


def prepare_training_requests(bookings: DataFrame) -> DataFrame:
    """Select the raw bookings with a known, non-negative wait."""
    return select_bookings_with_wait(bookings, "row_ord", *LEVELS).filter(
        "wait_days >= 0"
    )


def prepare_scoring_requests(bookings: DataFrame) -> DataFrame:
    """Prepare raw bookings for :func:`score`, including those without dates yet."""
    return clean_report(bookings, ["row_ord", *LEVELS])


def train(requests: DataFrame, model_path: str) -> DataFrame:
    """Fit all levels in one pass over a histogram of waits and save the model to a new path."""
    histogram = requests.groupBy(*LEVELS, "wait_days").agg(F.count("*").alias("times"))
    medians = histogram.rollup(*LEVELS).agg(
        F.expr(f"{len(LEVELS)} - bit_count(grouping_id()) AS depth"),
        F.expr("sum(times) AS bookings"),
        F.expr("percentile(wait_days, 0.5, times) AS median_wait"),
    )
    medians.write.partitionBy("depth").parquet(model_path)
    return load(requests.sparkSession, model_path)


def load(spark: SparkSession, model_path: str) -> DataFrame:
    """Load a model saved by :func:`train`."""
    key_schema = ", ".join(f"{name} string" for name in LEVELS)
    schema = f"{key_schema}, bookings bigint, median_wait double, depth int"
    return spark.read.schema(schema).parquet(model_path)


def score(requests: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_wait``. The input must contain ``row_ord`` and the three level columns."""
    global_median = model.filter("depth = 0").select("median_wait").scalar()
    scored = requests.withColumn(
        "predicted_wait", F.coalesce(global_median, F.lit(0.0))
    )
    for depth, shrinkage_weight in enumerate(_SHRINKAGE_WEIGHTS, start=1):
        join_keys = LEVELS[:depth]
        level_medians = model.filter(F.col("depth") == depth).selectExpr(
            *join_keys,
            "median_wait",
            f"bookings / (bookings + {shrinkage_weight}) AS trust",
        )
        weighted_estimate = F.expr(
            "predicted_wait * (1 - coalesce(trust, 0)) + coalesce(trust * median_wait, 0)"
        )
        joined = skew_left_join(
            scored, level_medians, join_keys, row_id=["row_ord"], nulls_match=True
        )
        scored = joined.withColumn("predicted_wait", weighted_estimate).drop(
            "median_wait", "trust"
        )
    return scored
