"""Month-partitioned tables, with partition overwrite for selected or still-open months."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.functions.calendar import month_key
from careledger.plans.extracts.windows import (
    Days,
    NightlyJob,
    Run,
    RowSelector,
    plan_runs,
    rows_of_runs,
    get_run_start_utc,
)
from careledger.sinks.tables import StoredTable

REFRESH_STARTS_AT = dt.time(3, 0)


def period_table(spark: SparkSession, root: str) -> StoredTable:
    """Return the month-partitioned table at ``root``."""
    return StoredTable(spark, root, key="period", gather=False)


def with_period(rows: DataFrame, date_column: str) -> DataFrame:
    """Drop rows with a null date and prepend the month as a ``period`` column."""
    dated_rows = rows.filter(F.col(date_column).isNotNull())
    return dated_rows.select(month_key(date_column).alias("period"), "*")


def publish_periods(
    rows: DataFrame,
    date_column: str,
    target: str,
    periods: Collection[str] | None = None,
) -> StoredTable:
    """Overwrite the given ``yyyyMM`` partitions, or the whole table if ``periods`` is None.

    A requested partition with no input rows is cleared. Rows in other periods are ignored.
    """
    table = period_table(rows.sparkSession, target)
    keyed_rows = with_period(rows, date_column)
    if periods is None:
        table.overwrite(keyed_rows)
    else:
        table.replace(keyed_rows.filter(F.col("period").isin(list(periods))), periods)
    return table


def refresh_periods(
    source: DataFrame,
    date_column: str,
    target: str,
    run_date: dt.date,
    look_back: int | None,
    row_selector: RowSelector = rows_of_runs,
    starts_at: dt.time = REFRESH_STARTS_AT,
) -> StoredTable:
    """Overwrite the open months with the rows ``row_selector`` returns as of the run's start.

    Open months are those overlapping the range from ``look_back`` days ago to yesterday. They pick
    up late-arriving and corrected rows, while closed months never change. A ``look_back`` of None
    performs a full load, as on the first run.
    """
    if look_back is None:
        run = Run(
            "all",
            Days(dt.date.min, dt.date.max),
            get_run_start_utc(run_date, starts_at),
        )
        periods = None
    else:
        job = NightlyJob(
            "open", date_column, starts_at, start_day=-look_back, monthly=True
        )
        (run,) = plan_runs(source.sparkSession, job, run_date)
        periods = sorted({f"{day:%Y%m}" for day in run.days.each()})
    rows = row_selector(source, date_column, [run]).drop("dataset")
    return publish_periods(rows, date_column, target, periods)
