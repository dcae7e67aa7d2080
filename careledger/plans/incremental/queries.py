"""Load and refresh a published table from a data directory, using a new scratch folder."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from careledger.plans.extracts.selections import current_issues
from careledger.plans.incremental.periods import refresh_periods
from careledger.sources.tables import read_table
from careledger.storage import new_scratch_folder


def refresh_open_periods(
    spark: SparkSession,
    data_dir: str,
    loaded_on: dt.date = dt.date(2026, 2, 20),
    refreshed_on: Sequence[dt.date] = (dt.date(2026, 3, 10), dt.date(2026, 4, 1)),
    look_back: int = 15,
) -> DataFrame:
    """Return drug issues by month after a full load and incremental refreshes of open months."""
    issues = read_table(spark, data_dir, "pharmacy_issues")
    target = new_scratch_folder(spark, "issues")
    table = refresh_periods(
        issues, "issued_at", target, loaded_on, None, current_issues
    )
    for run_date in refreshed_on:
        refresh_periods(
            issues, "issued_at", target, run_date, look_back, current_issues
        )
    return table.read()
