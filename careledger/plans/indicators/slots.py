"""Slot utilisation and cancellation recovery indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.functions.calendar import month_key
from careledger.functions.dates import duration_minutes
from careledger.functions.expressions import sum_or_zero
from careledger.operators.columns import drop_null_keys
from careledger.operators.sequences import preceding_count
from careledger.plans.appointments.inputs import clean_report, parse_dates
from careledger.plans.appointments.slots import (
    select_slot_columns,
    with_slot_aggregates,
)
from careledger.plans.appointments.vocabulary import ATTENDED, CANCELLED, SLOT_KEYS


def compute_utilisation(agenda: DataFrame) -> DataFrame:
    """Sum open, booked and attended minutes per month, site and doctor, excluding cancellations."""
    columns = ["site", "doctor_id", "appt_date", "booked_on", "status", "duration"]
    entries = parse_dates(clean_report(agenda, columns), "appt_date").filter(
        "appt_date IS NOT NULL"
    )
    is_open = F.isnull("booked_on")
    is_booked = ~is_open & ~F.col("status").eqNullSafe(CANCELLED)
    is_attended = ~is_open & (F.col("status") == ATTENDED)
    minutes = F.col("minutes")
    return (
        entries.withColumn("minutes", duration_minutes("duration"))
        .groupBy(month_key("appt_date").alias("period"), "site", "doctor_id")
        .agg(
            F.count_if(is_open).alias("open_entries"),
            F.count_if(is_booked).alias("booked_entries"),
            sum_or_zero(F.when(is_open, minutes)).alias("open_minutes"),
            sum_or_zero(F.when(is_booked, minutes)).alias("booked_minutes"),
            sum_or_zero(F.when(is_attended, minutes)).alias("attended_minutes"),
        )
        .withColumn(
            "utilisation",
            F.expr("try_divide(attended_minutes, open_minutes + booked_minutes)"),
        )
    )


def compute_cancellation_recovery(bookings: DataFrame) -> DataFrame:
    """Count total, rebooked and recovered cancellations per month, site and specialty.

    Cancellations before a slot's last booking count as rebooked, and those before its last attended
    booking count as recovered. A single running count provides both without a self-join.
    """
    is_cancelled = F.col("status") == CANCELLED
    prior_cancellations = F.col("cancelled_before")
    slot_bookings = with_slot_aggregates(
        drop_null_keys(select_slot_columns(bookings), SLOT_KEYS),
        cancelled_before=preceding_count(is_cancelled),
    )
    counts = {
        "cancellations": F.count_if(is_cancelled),
        "rebooked": F.max(prior_cancellations),
        "recovered": F.max(
            F.when(F.col("status") == ATTENDED, prior_cancellations).otherwise(0)
        ),
    }
    per_slot = slot_bookings.groupBy(*SLOT_KEYS).agg(
        *[count.alias(name) for name, count in counts.items()]
    )
    return (
        per_slot.filter("cancellations > 0")
        .groupBy(month_key("appt_date").alias("period"), "site", "specialty_name")
        .agg(*[F.sum(name).alias(name) for name in counts])
        .withColumn("recovery_rate", F.expr("recovered / cancellations"))
    )
