"""Audits of the data that nightly extracts lose to late-arriving rows and text truncation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.functions import calendar
from careledger.functions.expressions import quoted, sum_or_zero
from careledger.functions.text import TRUNCATION_MARKER, TEXT_LIMIT
from careledger.operators.columns import union_by_name, text_columns
from careledger.plans.extracts.windows import SOURCE_DATE_COLUMNS
from careledger.sources.extracts import event_day


def _count_daily_arrivals(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows by source, event date and local recording date.

    The result size is bounded by the number of dates, regardless of input volume.
    """
    dated_dfs = [
        df.select(
            F.lit(name).alias("source"),
            event_day(df, SOURCE_DATE_COLUMNS[name]).alias("day"),
            calendar.local_date("recorded_at").alias("recorded_on"),
        )
        for name, df in sources.items()
    ]
    by_day = (
        union_by_name(*dated_dfs)
        .filter("day IS NOT NULL")
        .groupBy("source", "day", "recorded_on")
    )
    return by_day.agg(F.count("*").alias("arrived"))


def compute_extract_volumes(
    plan_df: DataFrame, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the on-time and late rows in each planned run's window.

    A row is on time if it was recorded before the run date.
    """
    runs_df = plan_df.filter(
        F.col("window_start").isNotNull() & F.col("source").isin(*sources)
    )
    arrivals_df = _count_daily_arrivals(sources)
    is_on_time = F.col("recorded_on") < F.col("run_date")
    # Windows can be open-ended, so explode only the dates on which the source has rows. There is
    # one array per source, and its size is bounded by the number of distinct dates.
    active_days_df = arrivals_df.groupBy("source").agg(
        F.collect_set("day").alias("days")
    )
    explode_days_sql = (
        "explode_outer(filter(days, day -> day BETWEEN window_start AND window_end))"
    )
    return (
        runs_df.join(F.broadcast(active_days_df), "source", "left")
        .selectExpr("job_id", "run_date", "source", f"{explode_days_sql} AS day")
        .join(arrivals_df, ["source", "day"], "left")
        .groupBy("job_id", "run_date")
        .agg(
            sum_or_zero(F.when(is_on_time, F.col("arrived"))).alias("seen_rows"),
            sum_or_zero(F.when(~is_on_time, F.col("arrived"))).alias("later_rows"),
        )
    )


def count_missed_late_rows(
    sources: Mapping[str, DataFrame], lookback_days: tuple[int, ...] = (1, 15)
) -> DataFrame:
    """Count rows recorded after their month left each lookback window, by source and month."""
    days_late = F.datediff("recorded_on", F.last_day("day"))
    missed_counts = [
        sum_or_zero(F.when(days_late >= days, F.col("arrived"))).alias(
            f"missed_by_{days}"
        )
        for days in lookback_days
    ]
    by_month = _count_daily_arrivals(sources).groupBy(
        "source", calendar.month_key("day").alias("period")
    )
    return by_month.agg(
        F.sum("arrived").alias("row_count"),
        *missed_counts,
        F.max(days_late).alias("max_lateness"),
    )


def compute_truncation_losses(
    tables: Mapping[str, DataFrame], limit: int = TEXT_LIMIT
) -> DataFrame:
    """Measure how much each text column loses to truncation, scanning each table once."""

    def build_column_stats(name: str):
        length = F.length(quoted(name))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(length).alias("filled_values"),
            F.count_if(length > limit).alias("cut_values"),
            sum_or_zero(F.greatest(length - limit, F.lit(0))).alias("lost_characters"),
            F.max(length).alias("longest_before"),
        )

    stats_dfs = [
        df.agg(
            F.array(*map(build_column_stats, text_columns(df))).alias("columns")
        ).select(F.lit(name).alias("table_name"), F.inline("columns"))
        for name, df in tables.items()
    ]
    longest_after_sql = f"if(longest_before > {limit}, {limit + len(TRUNCATION_MARKER)}, longest_before)"
    return union_by_name(*stats_dfs).withColumn(
        "longest_after", F.expr(longest_after_sql)
    )


def with_reporting_calendar(
    df: DataFrame, utc_column: str, start_day: int, end_day: int, add_day: int
) -> DataFrame:
    """Add reporting calendar columns, treating each row's UTC timestamp as the job start time."""
    window = calendar.day_window(F.col("local_date"), start_day, end_day, add_day)
    return df.withColumn("local_date", calendar.local_date(utc_column)).withColumns(
        {
            **calendar.period_keys(window),
            "year_days": calendar.days_since_year_start(utc_column, window.start),
        }
    )
