"""Daily bed occupancy and waiting list census."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careledger.functions.expressions import sum_or_zero
from careledger.operators.columns import union_by_name
from careledger.operators.sequences import preceding_sum, look_back
from careledger.operators.timelines import (
    distinct_count_deltas,
    fill_missing_days,
    spans_to_deltas,
    cumulative_sum,
)
from careledger.plans.appointments.inputs import clean_report, parse_dates
from careledger.plans.appointments.vocabulary import CANCELLED


def compute_bed_occupancy(stays: DataFrame, last_day: dt.date) -> DataFrame:
    """Compute admissions, discharges, and end-of-day and peak occupancy per site, ward and day.

    A stay occupies a bed over ``[admitted_at, discharged_at)``, or indefinitely if the discharge is
    null. Stays with a zero or negative duration are excluded. Every ward has a row for each day
    from its first admission onward, and a null site or ward forms its own group.
    """
    keys = ["site", "ward"]
    valid_stays = stays.filter(
        "admitted_at IS NOT NULL AND (discharged_at > admitted_at) IS NOT FALSE"
    )
    deltas = (
        spans_to_deltas(valid_stays, "admitted_at", "discharged_at", "instant")
        .withColumn("day", F.col("instant").cast("date"))
        .filter(F.col("day") <= last_day)
    )
    per_timestamp = deltas.groupBy(*keys, "day", "instant").agg(
        F.expr("count_if(change > 0) AS admissions"), F.sum("change").alias("change")
    )
    intraday = look_back(
        per_timestamp, [*keys, "day"], ["instant"], earlier=preceding_sum("change")
    )
    patient_deltas = distinct_count_deltas(deltas, keys, "patient_id", "patients")
    # The previous day's closing count is a candidate peak, unless an event falls exactly at midnight.
    opening_delta = "if(bool_or(instant = CAST(day AS timestamp_ntz)), NULL, 0)"
    daily = (
        union_by_name(
            intraday, patient_deltas, fill_missing_days(deltas, keys, last_day)
        )
        .groupBy(*keys, "day")
        .agg(
            *[
                sum_or_zero(name).alias(name)
                for name in ("admissions", "change", "patients")
            ],
            F.expr(f"greatest(max(earlier + change), {opening_delta}) AS rise"),
        )
    )
    occupancy = cumulative_sum("change", keys)
    return daily.select(
        F.col("day").alias("census_date"),
        *keys,
        "admissions",
        F.expr("admissions - change AS discharges"),
        occupancy.alias("in_bed"),
        cumulative_sum("patients", keys).alias("patients"),
        (occupancy - F.col("change") + F.col("rise")).alias("peak_in_bed"),
    )


def compute_waiting_list(
    bookings: DataFrame, first_day: dt.date, last_day: dt.date
) -> DataFrame:
    """Compute pending appointments, distinct patients and days waited per day, site and specialty.

    A non-cancelled booking is pending over ``[booked_on, appt_date)``. Days with no pending
    appointments are omitted.
    """
    keys = ["site", "specialty_name"]
    date_columns = ["booked_on", "appt_date"]
    pending = (
        parse_dates(
            clean_report(bookings, [*keys, *date_columns, "patient_id", "status"]),
            *date_columns,
        )
        .filter(
            ~F.col("status").eqNullSafe(CANCELLED) & (F.col("booked_on") <= last_day)
        )
        .withColumn("listed_on", F.greatest("booked_on", F.lit(first_day)))
        .filter("listed_on < appt_date")
    )
    deltas = spans_to_deltas(pending, "listed_on", "appt_date")
    booking_deltas = deltas.groupBy(*keys, "day").agg(
        F.sum("change").alias("waiting"),
        F.sum(F.col("change") * F.unix_date("booked_on")).alias("booking_days"),
        F.expr("min(if(change < 0, booked_on, NULL)) AS oldest_leaving"),
    )
    patient_deltas = distinct_count_deltas(deltas, keys, "patient_id", "patients")
    measures = ("waiting", "patients", "booking_days")
    daily = (
        union_by_name(
            booking_deltas,
            patient_deltas,
            fill_missing_days(booking_deltas, keys, last_day),
        )
        .groupBy(*keys, "day")
        .agg(
            *[F.sum(name).alias(name) for name in measures],
            F.min("oldest_leaving").alias("oldest"),
        )
    )
    # If the list is non-empty, its oldest booking is the oldest of all those removed on a later day.
    descending_window = Window.partitionBy(*keys).orderBy(F.desc("day"))
    later_days_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        daily.withColumns({name: cumulative_sum(name, keys) for name in measures})
        .withColumn("oldest", F.min("oldest").over(later_days_window))
        .filter((F.col("waiting") > 0) & (F.col("day") <= last_day))
        .selectExpr(
            "day AS list_date",
            *keys,
            "waiting",
            "patients",
            "(waiting * unix_date(day) - booking_days) / waiting AS mean_days_waited",
            "datediff(day, oldest) AS max_days_waited",
        )
    )
