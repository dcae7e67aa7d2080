"""Publish three kinds of extract: windowed, windowed with a transform, and full snapshot.

Nightly jobs accept a single run date or a date range. For a range, only the last run that would
overwrite each dataset is executed, and those runs share a single scan of the source.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.operators.columns import union_by_name, truncate_long_text
from careledger.plans.extracts.windows import (
    RUNS_PER_COMMIT,
    Days,
    NightlyJob,
    Run,
    RowSelector,
    iter_pending_run_batches,
    publish_runs,
    rows_of_runs,
    get_covering_range,
)
from careledger.session import run_concurrently
from careledger.sinks.csv_files import CsvDatasets
from careledger.sinks.publication import Publication
from careledger.sinks.tables import StoredTable
from careledger.sinks.workbooks import WorkbookDatasets
from careledger.sources.extracts import (
    Source,
    extract_snapshot,
    extract_window,
    extract_year,
)
from careledger.storage import ScratchSpace

Transform = Callable[[Mapping[str, DataFrame]], Mapping[str, DataFrame]]

FILE_FORMATS = {"csv": CsvDatasets, "xlsx": WorkbookDatasets, "parquet": StoredTable}


def with_dataset_name(df: DataFrame, dataset: str) -> DataFrame:
    """Prepend a ``dataset`` column that assigns all rows to one dataset of a publication."""
    return df.select(F.lit(dataset).alias("dataset"), "*")


def extract_runs(
    spark: SparkSession, job: NightlyJob, source: Source, runs: Sequence[Run]
) -> DataFrame:
    """Extract the rows in each run's window, reading only the date range that covers the runs."""
    window_df = extract_window(
        spark, source, job.date_column, *get_covering_range(runs)
    )
    return rows_of_runs(window_df, job.date_column, runs)


def extract_and_publish(
    spark: SparkSession,
    job: NightlyJob,
    source: Source,
    target: str,
    nights: Days | dt.date,
    *,
    select: RowSelector | None = None,
    resume: bool = False,
    runs_per_commit: int = RUNS_PER_COMMIT,
) -> WorkbookDatasets:
    """Extract each run's window, truncate long text and overwrite its workbook under ``target``.

    When a date filter is not enough, pass ``select`` to pick each run's rows from the full source.
    """
    publication = WorkbookDatasets(spark, target, fixed_names=True)
    for runs in iter_pending_run_batches(
        publication, job, nights, resume, runs_per_commit
    ):
        if select:
            df = select(extract_snapshot(spark, source), job.date_column, runs)
        else:
            df = extract_runs(spark, job, source, runs)
        publish_runs(publication, truncate_long_text(df), runs)
    return publication


def stage_sources(
    spark: SparkSession,
    job: NightlyJob,
    sources: Mapping[str, Source],
    runs: Sequence[Run],
    staging_factory: Callable[[str], Publication],
    scratch: ScratchSpace,
) -> dict[str, DataFrame]:
    """Extract each source once and stage each run's rows as ``name_START_END``.

    Returns the extracts materialised in ``scratch``, with the run's ``dataset`` as the first column.
    Downstream steps use these, so the staged files are only for inspection and are never read back.
    """

    def extract_and_stage(name: str) -> DataFrame:
        df = scratch.materialise(extract_runs(spark, job, sources[name], runs))
        staged_runs = [run._replace(dataset=run.days.label(name)) for run in runs]
        labels_json = json.dumps(
            {
                run.dataset: staged_run.dataset
                for run, staged_run in zip(runs, staged_runs)
            }
        )
        label_col = F.from_json(F.lit(labels_json), "map<string, string>")[
            F.col("dataset")
        ]
        publish_runs(
            staging_factory(name), df.withColumn("dataset", label_col), staged_runs
        )
        return df

    return dict(
        zip(
            sources,
            run_concurrently(
                spark, [partial(extract_and_stage, name) for name in sources]
            ),
        )
    )


def make_staging_factory(
    spark: SparkSession, target: str, file_format: str
) -> Callable[[str], Publication]:
    """Return a factory that maps a source name to its publication under ``target/staging``."""
    return lambda name: FILE_FORMATS[file_format](spark, f"{target}/staging/{name}")


def apply_transform(
    inputs: Mapping[str, DataFrame], transform: Transform, result: str
) -> DataFrame:
    """Apply a user-supplied transform to the input tables and return the output named ``result``."""
    outputs = transform(inputs)
    if result not in outputs:
        raise KeyError(f"the transform returned {sorted(outputs)}, but not {result!r}")
    return outputs[result]


def extract_transform_publish(
    spark: SparkSession,
    job: NightlyJob,
    sources: Mapping[str, Source],
    transform: Transform,
    result: str,
    target: str,
    nights: Days | dt.date,
    *,
    staging_format: str = "xlsx",
    resume: bool = False,
    runs_per_commit: int = 12,
) -> WorkbookDatasets:
    """Stage each run's extracts under ``target/staging``, transform them and publish ``result``.

    The transform is applied to one window at a time. If it fails, published datasets are unchanged.
    """
    publication = WorkbookDatasets(spark, target, fixed_names=True)
    staging_factory = make_staging_factory(spark, target, staging_format)

    def transform_run(extracts: Mapping[str, DataFrame], run: Run) -> DataFrame:
        run_filter = F.col("dataset") == run.dataset
        inputs = {
            name: df.filter(run_filter).drop("dataset") for name, df in extracts.items()
        }
        return with_dataset_name(
            apply_transform(inputs, transform, result), run.dataset
        )

    for runs in iter_pending_run_batches(
        publication, job, nights, resume, runs_per_commit
    ):
        with ScratchSpace(spark, "extracts") as scratch:
            extracts = stage_sources(
                spark, job, sources, runs, staging_factory, scratch
            )
            result_dfs = [transform_run(extracts, run) for run in runs]
            publish_runs(publication, union_by_name(*result_dfs), runs)
    return publication


def overwrite_dataset(
    df: DataFrame, name: str, target: str, file_format: str = "xlsx"
) -> Publication:
    """Overwrite one dataset without truncating text. Other datasets in ``target`` are unchanged."""
    options = {"fixed_names": True} if file_format == "xlsx" else {}
    publication = FILE_FORMATS[file_format](df.sparkSession, target, **options)
    publication.replace(with_dataset_name(df, name), [name])
    return publication


def publish_snapshot(
    spark: SparkSession, name: str, source: Source, target: str
) -> Publication:
    """Overwrite the dataset ``name`` with a full snapshot of the source."""
    return overwrite_dataset(extract_snapshot(spark, source), name, target)


def publish_year(
    spark: SparkSession,
    name: str,
    source: Source,
    year_column: str,
    year: int,
    target: str,
) -> Publication:
    """Overwrite the dataset ``name_yyyy`` with the source rows for the given year."""
    df = extract_year(spark, source, year_column, year)
    return overwrite_dataset(df, f"{name}_{year:04}", target)
