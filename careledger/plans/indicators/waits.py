"""Wait time indicators. All statuses, duplicate rows and negative waits are included."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careledger.functions.calendar import month_key
from careledger.operators.columns import drop_null_keys
from careledger.plans.appointments.inputs import (
    clean_report,
    parse_dates,
    with_wait_days,
)
from careledger.plans.appointments.vocabulary import FIRST_VISIT, FOLLOW_UP

# The relative rank error of percentile_approx is 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


def select_bookings_with_wait(bookings: DataFrame, *columns: str) -> DataFrame:
    """Clean the given booking columns, parse dates and keep rows with a non-null ``wait_days``."""
    cleaned = with_wait_days(
        clean_report(bookings, [*columns, "booked_on", "appt_date"])
    )
    return cleaned.filter("wait_days IS NOT NULL")


def compute_monthly_wait_stats(booking_counts: DataFrame) -> DataFrame:
    """Compute wait time statistics per month, site, specialty group and visit type.

    Returns the total, mean, exact median, minimum and maximum. Waits are whole days, so each group
    is pre-aggregated to a count per wait. The median is then computed from a histogram whose size is
    bounded by the date range, regardless of the number of appointments.
    """
    keys = ["site", "specialty_group", "visit_type"]
    visits = booking_counts.filter(F.col("visit_type").isin(FIRST_VISIT, FOLLOW_UP))
    histogram = (
        drop_null_keys(visits, [*keys, "wait_days"])
        .groupBy(month_key("appt_date").alias("period"), *keys, "wait_days")
        .agg(F.sum("copies").alias("times"))
    )
    measures = [
        "sum(times) AS appointments",
        "sum(times * wait_days) AS total_wait",
        "sum(times * wait_days) / sum(times) AS mean_wait",
        "percentile(wait_days, 0.5, times) AS median_wait",
        "min(wait_days) AS min_wait",
        "max(wait_days) AS max_wait",
    ]
    return histogram.groupBy("period", *keys).agg(*map(F.expr, measures))


def compute_first_visit_trend(bookings: DataFrame, window_days: int = 28) -> DataFrame:
    """Compute the daily and rolling mean first-visit wait per site and specialty.

    The window covers the last ``window_days`` days. It runs over daily totals, so each window
    partition has at most one row per calendar day.
    """
    keys = ["site", "specialty_name"]
    first_visits = select_bookings_with_wait(bookings, *keys, "visit_type").filter(
        F.col("visit_type") == FIRST_VISIT
    )
    daily = (
        drop_null_keys(first_visits, keys)
        .groupBy(*keys, "appt_date")
        .agg(F.count("*").alias("appointments"), F.sum("wait_days").alias("waited"))
    )
    rolling_window = (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date("appt_date"))
        .rangeBetween(1 - window_days, 0)
    )
    rolling_count = F.sum("appointments").over(rolling_window)
    return daily.select(
        *keys,
        "appt_date",
        "appointments",
        F.expr("waited / appointments AS mean_wait"),
        rolling_count.alias(f"appointments_{window_days}d"),
        (F.sum("waited").over(rolling_window) / rolling_count).alias(
            f"mean_wait_{window_days}d"
        ),
    )


def approximate_percentiles(bookings: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 wait times per month and specialty using mergeable sketches."""
    waits = drop_null_keys(
        select_bookings_with_wait(bookings, "specialty_name"), ["specialty_name"]
    )
    percentiles = (50, 90, 99)
    estimates = F.percentile_approx(
        "wait_days", [p / 100 for p in percentiles], _PERCENTILE_ACCURACY
    )
    return waits.groupBy(month_key("appt_date").alias("period"), "specialty_name").agg(
        F.count("*").alias("appointments"),
        *[
            estimates[index].alias(f"p{percentile}")
            for index, percentile in enumerate(percentiles)
        ],
    )


def compute_preferred_date_delay(bookings: DataFrame) -> DataFrame:
    """Compute the delay from preferred date to appointment per month, site and specialty.

    Unlike a wait measured from the booking date, this does not penalise the hospital when a patient
    chooses a later date. The delay is 0 for an appointment on or before the preferred date.
    """
    columns = ["site", "specialty_name", "appt_date", "preferred_date"]
    cleaned = parse_dates(
        clean_report(bookings, columns), "appt_date", "preferred_date"
    )
    delay = F.greatest(F.datediff("appt_date", "preferred_date"), F.lit(0))
    grouped = drop_null_keys(cleaned, columns).groupBy(
        month_key("appt_date").alias("period"), "site", "specialty_name"
    )
    return grouped.agg(
        F.count("*").alias("appointments"),
        F.count_if(delay == 0).alias("in_time"),
        F.avg(delay).alias("mean_delay"),
        F.max(delay).alias("max_delay"),
    )
