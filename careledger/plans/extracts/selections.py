"""Row selectors for extracts where inclusion depends on other rows, not just on a date filter.

Like :func:`careledger.plans.extracts.windows.rows_of_runs`, each selector handles multiple runs
at once and limits each run to the data recorded as of its start time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.functions.dates import timestamp_ntz_literal
from careledger.operators.joins import prune_to_batch_keys
from careledger.operators.sequences import last_per_key
from careledger.plans.extracts.windows import Days, Run, rows_of_runs
from careledger.plans.indicators.inpatient import READMISSION_DAYS, with_previous_stay


def current_issues(
    issues: DataFrame, date_column: str, runs: Sequence[Run]
) -> DataFrame:
    """Return each issue's latest revision as of each run, if it falls within that run's window.

    Full rows are read only within the windows. A revision dated outside a window still supersedes
    earlier ones, so the history of those issues is also read, projected to its three key columns.
    """
    window_df = rows_of_runs(issues, date_column, runs)
    history_df = prune_to_batch_keys(
        issues.select("issue_id", "revision", "recorded_at"), window_df, "issue_id"
    )
    as_of_filters = [
        F.col("recorded_at") <= timestamp_ntz_literal(run.instant) for run in runs
    ]
    max_revisions = F.array(
        *[F.max(F.when(is_visible, F.col("revision"))) for is_visible in as_of_filters]
    )
    max_revisions_df = history_df.groupBy("issue_id").agg(
        F.map_from_arrays(F.lit([run.dataset for run in runs]), max_revisions).alias(
            "_highest"
        )
    )
    latest_df = last_per_key(window_df, ["dataset", "issue_id"], "revision").join(
        max_revisions_df, "issue_id"
    )
    return latest_df.filter("revision = _highest[dataset]").select(*window_df.columns)


def readmitted_stays(
    stays: DataFrame, date_column: str, runs: Sequence[Run]
) -> DataFrame:
    """Return admissions in each run's window that follow a discharge within ``READMISSION_DAYS``.

    The previous discharge must also have been recorded by the run's start time.
    """
    lookback = dt.timedelta(READMISSION_DAYS)
    lookback_runs = [
        run._replace(days=Days(run.days.first - lookback, run.days.last))
        for run in runs
    ]
    identified_stays_df = stays.filter("patient_id IS NOT NULL")
    linked_df = with_previous_stay(
        rows_of_runs(identified_stays_df, date_column, runs),
        earlier=rows_of_runs(identified_stays_df, "discharged_at", lookback_runs),
        scope=["dataset"],
    )
    return linked_df.filter("previous_stay_id IS NOT NULL")
