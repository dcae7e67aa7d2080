"""Run the models on a data directory: train on appointments before a cut-off, score the rest."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.plans.forecasts import demand, no_show, wait_days
from careledger.sources.tables import read_table
from careledger.storage import new_scratch_folder

CUT_OFF = dt.date(2026, 3, 1)


def _train_test_split(rows: DataFrame, cut_off: dt.date) -> tuple[DataFrame, DataFrame]:
    return rows.filter(F.col("appt_date") < cut_off), rows.filter(
        F.col("appt_date") >= cut_off
    )


def no_show_model(
    spark: SparkSession, data_dir: str, cut_off: dt.date = CUT_OFF
) -> DataFrame:
    """Predict the no-show probability of each attended or missed booking in the test set."""
    features = no_show.build_booking_features(read_table(spark, data_dir, "bookings"))
    train_set, test_set = _train_test_split(
        features.filter("no_show IS NOT NULL"), cut_off
    )
    return no_show.score(
        test_set, no_show.train(train_set, new_scratch_folder(spark, "no-show-model"))
    )


def wait_days_model(
    spark: SparkSession, data_dir: str, cut_off: dt.date = CUT_OFF
) -> DataFrame:
    """Return the actual and predicted wait for each booking in the test set."""
    train_set, test_set = _train_test_split(
        wait_days.prepare_training_requests(read_table(spark, data_dir, "bookings")),
        cut_off,
    )
    model = wait_days.train(train_set, new_scratch_folder(spark, "wait-model"))
    return wait_days.score(test_set, model).select(
        "row_ord", "wait_days", "predicted_wait"
    )


def booking_demand_forecast(
    spark: SparkSession, data_dir: str, cut_off: dt.date = CUT_OFF
) -> DataFrame:
    """Return actual and forecast daily appointments per site, from the cut-off to month end."""
    month_end = cut_off.replace(day=calendar.monthrange(cut_off.year, cut_off.month)[1])
    return demand.forecast_daily_demand(
        read_table(spark, data_dir, "bookings"), cut_off, month_end
    )
