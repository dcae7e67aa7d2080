"""Streaming counterparts of the nightly extracts. Every period accepts late data indefinitely."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.functions.calendar import REPORTING_ZONE
from careledger.operators.columns import truncate_long_text
from careledger.plans.extracts.jobs import RECORD_USAGE
from careledger.plans.incremental.derived import IncrementalDailyView
from careledger.plans.incremental.periods import with_period, period_table
from careledger.sinks.publication import Batch
from careledger.streaming.runner import StreamJob


def period_stream(source: DataFrame, date_column: str, root: str) -> StreamJob:
    """Truncate long text and append incoming rows to a published table partitioned by month."""
    table = period_table(source.sparkSession, f"{root}/result")

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        table.append(batch_df, batch)
        table.compact()

    return StreamJob(
        with_period(truncate_long_text(source), date_column),
        root,
        process_batch,
        table.read,
    )


def usage_stream(usage: DataFrame, root: str) -> StreamJob:
    """Count clinical forms per day, site and kind, and how many missed the nightly extract.

    Duplicates of an entry are identical, so they fall in the same day partition whenever they
    arrive. Deduplicating within each day therefore counts every entry once.
    """
    starts_at = RECORD_USAGE.starts_at
    day = F.col("written_at").cast("date")
    cutoff_offset = F.expr(f"INTERVAL '1 {starts_at:%H:%M}' DAY TO MINUTE")
    recorded_at_local = F.convert_timezone(
        F.lit("UTC"), F.lit(REPORTING_ZONE), "recorded_at"
    )
    entries = usage.filter("written_at IS NOT NULL").select(
        "entry_id",
        day.alias("usage_date"),
        "site",
        "record_kind",
        "doctor_id",
        (recorded_at_local > day.cast("timestamp_ntz") + cutoff_offset).alias("late"),
    )

    def aggregate_usage(df: DataFrame) -> DataFrame:
        groups = df.distinct().groupBy("day", "usage_date", "site", "record_kind")
        return groups.agg(
            F.count("*").alias("entries"),
            F.count_distinct("doctor_id").alias("doctors"),
            F.count_if("late").alias("late_entries"),
        )

    view = IncrementalDailyView(
        usage.sparkSession, root, F.col("usage_date"), aggregate_usage
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        view.absorb(batch_df.distinct(), batch)

    return StreamJob(entries, root, process_batch, view.read)
