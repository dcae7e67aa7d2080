"""Forecast daily appointment demand per site for the coming weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.operators.pivots import group_count
from careledger.plans.appointments.inputs import clean_report, parse_dates

_CLOSED_AFTER_DAYS = 91


def forecast_daily_demand(
    bookings: DataFrame, start_date: dt.date, end_date: dt.date
) -> DataFrame:
    """Return the daily ``forecast`` and ``actual`` for each site with history before ``start_date``.

    The forecast is the interquartile mean of the same weekday's counts over the site's full
    history, which captures weekly seasonality and is robust to holidays and outliers. Days before
    a site's first booking are not zero-filled, nor are gaps of over a quarter between bookings
    (e.g. from a mistyped year). A weekday with no history falls back to the site's daily mean.
    """
    parsed = parse_dates(clean_report(bookings, ["site", "appt_date"]), "appt_date")
    day, is_past = F.col("day"), F.col("day") < 0
    # Map keys are day offsets from start_date, so each site's map has at most one entry per date.
    sites = (
        group_count(parsed, ["site", "appt_date"], "booked")
        .withColumn("day", F.datediff("appt_date", F.lit(start_date)))
        .groupBy("site")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(day, "booked"))).alias("counts"),
            F.sort_array(F.collect_set(F.when(is_past, day - F.pmod(day, 7)))).alias(
                "busy_weeks"
            ),
            F.sum(F.when(is_past, F.col("booked"))).alias("total"),
            F.min(day).alias("since"),
        )
        .filter("since < 0")
        .withColumn("open_weeks", _with_zero_demand_weeks(F.col("busy_weeks")))
    )

    def get_booking_count(offset: Column) -> Column:
        return F.zeroifnull(F.try_element_at("counts", offset))

    same_weekdays = F.transform("open_weeks", lambda week: week + day % 7)
    history = F.transform(
        F.filter(same_weekdays, lambda offset: offset >= F.col("since")),
        get_booking_count,
    )
    trim_size = "int(size(history) / 4)"
    trimmed_history = (
        f"slice(history, {trim_size} + 1, size(history) - 2 * {trim_size})"
    )
    trimmed_mean = "try_divide(aggregate(middle, 0D, (total, count) -> total + count), size(middle))"
    return (
        sites.withColumn(
            "day", F.explode(F.sequence(F.lit(0), F.lit((end_date - start_date).days)))
        )
        .withColumn("history", F.sort_array(history))
        .withColumn("middle", F.expr(trimmed_history))
        .select(
            "site",
            F.date_add(F.lit(start_date), day).alias("appt_date"),
            get_booking_count(day).alias("actual"),
            F.expr(f"coalesce({trimmed_mean}, total / -since) AS forecast"),
        )
    )


def _with_zero_demand_weeks(active_weeks: Column) -> Column:
    """Return the start offsets of active weeks and later zero-demand weeks, excluding closures."""

    def fill_gap(week: Column, next_active_week: Column) -> Column:
        filled_weeks = F.sequence(week, F.zeroifnull(next_active_week) - 7, F.lit(7))
        return F.when(
            next_active_week - week > _CLOSED_AFTER_DAYS, F.array(week)
        ).otherwise(filled_weeks)

    return F.flatten(
        F.zip_with(
            active_weeks, F.slice(active_weeks, 2, F.size(active_weeks)), fill_gap
        )
    )
