"""Deliver each job's nightly dataset under a stable file name that dashboards can link to."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from careledger.functions.expressions import quoted, sum_or_zero
from careledger.operators.columns import text_columns
from careledger.plans.extracts.catalogue import Extractor, resolve_nightly_jobs
from careledger.session import create_literal_df, run_concurrently
from careledger.sinks.delivered import deliver_file, read_delivered
from careledger.sinks.fixed_names import FixedNameFolder

_FILE_METRICS_SCHEMA = """file_name string, run_date date, job_id bigint, row_count bigint, column_count int,
              text_length bigint"""


def deliver_nightly_files(
    descriptors_df: DataFrame,
    extractor: Extractor,
    target: str,
    run_dates: Iterable[dt.date],
) -> DataFrame:
    """Run the jobs in run date order, then read back the delivered files and return their metrics.

    Each file is named after its dataset and written as CSV if the format is ``csv``, otherwise as
    XLSX. When jobs share a file name, the latest run date takes precedence, with ties broken by the
    highest ``job_id``. Invalid jobs and jobs with an unknown source are skipped. A failed job leaves
    its previous file in place, and the error is raised after that date's other jobs finish.
    """
    spark = descriptors_df.sparkSession
    folder = FixedNameFolder(spark, target)
    deliveries = {}

    def deliver_by_priority(file_name: str, candidate_jobs: list[Row]) -> None:
        for job in sorted(candidate_jobs, key=lambda job: -job.job_id):
            if (df := extractor(spark, job)) is not None:
                deliver_file(df, folder, file_name)
                deliveries[file_name] = job, df.schema
                return

    def compute_metrics(file_name: str, job: Row, schema: StructType) -> tuple:
        df = read_delivered(folder, file_name, schema)
        lengths = (sum_or_zero(F.length(quoted(name))) for name in text_columns(df))
        row_count, text_length = df.agg(F.count("*"), sum(lengths, F.lit(0))).first()
        return (
            file_name,
            job.run_date,
            job.job_id,
            row_count,
            len(df.columns),
            text_length,
        )

    for run_date in sorted(run_dates):
        jobs_by_file: dict[str, list[Row]] = {}
        for job in resolve_nightly_jobs(descriptors_df, run_date):
            if job.dataset is not None:
                extension = "csv" if job.format == "csv" else "xlsx"
                jobs_by_file.setdefault(f"{job.dataset}.{extension}", []).append(job)
        run_concurrently(
            spark,
            [partial(deliver_by_priority, *item) for item in jobs_by_file.items()],
        )
    metrics = run_concurrently(
        spark,
        [
            partial(compute_metrics, name, *delivery)
            for name, delivery in deliveries.items()
        ],
    )
    return create_literal_df(spark, metrics, _FILE_METRICS_SCHEMA)
