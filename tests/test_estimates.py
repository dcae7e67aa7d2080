"""Tests comparing sketches to exact results, and models to baselines on held-out March data."""

from collections import defaultdict

import pytest

from careledger.plans.appointments.inputs import clean_report, with_wait_days
from careledger.plans.forecasts import demand, no_show, queries, wait_days
from careledger.plans.forecasts.queries import CUT_OFF
from careledger.plans.indicators import patients
from careledger.plans.indicators import queries as indicators
from careledger.sources.tables import read_table
from tests.support import to_multiset, table, values


@pytest.fixture(params=["awkward", "sf0.1"])
def data_dir(request, data_root, awkward):
    return awkward if request.param == "awkward" else str(data_root / request.param)


def collect_dated_bookings(spark, data_dir):
    columns = [
        "site",
        "specialty_name",
        "patient_id",
        "status",
        "booked_on",
        "appt_date",
    ]
    df = with_wait_days(clean_report(read_table(spark, data_dir, "bookings"), columns))
    return df.where("appt_date IS NOT NULL").collect()


def test_approx_percentiles_are_within_rank_error(spark, data_dir):
    waits = defaultdict(list)
    for row in collect_dated_bookings(spark, data_dir):
        if row.specialty_name and row.wait_days is not None:
            waits[f"{row.appt_date:%Y%m}", row.specialty_name].append(row.wait_days)
    estimates = indicators.wait_percentiles_approx(spark, data_dir).collect()
    assert {row[:2]: row.appointments for row in estimates} == {
        key: len(w) for key, w in waits.items()
    }
    for row in estimates:
        group = waits[row[:2]]
        for quantile, wait in zip((0.5, 0.9, 0.99), row[3:]):
            assert wait in group
            assert sum(w < wait for w in group) / len(group) <= quantile + 0.005
            assert sum(w <= wait for w in group) / len(group) >= quantile - 0.005


def test_approx_distinct_patients_are_within_five_percent(spark, data_dir):
    patient_ids = defaultdict(list)
    for row in collect_dated_bookings(spark, data_dir):
        if row.status == "Atendida" and row.site and row.patient_id:
            for period in (f"{row.appt_date:%Y%m}", None):
                for site in (row.site, None):
                    patient_ids[period, site].append(row.patient_id)
    estimates = indicators.distinct_patients_approx(spark, data_dir).collect()
    assert {row[:2]: row.visits for row in estimates} == {
        key: len(ids) for key, ids in patient_ids.items()
    }
    for row in estimates:
        assert row.patients == pytest.approx(
            len(set(patient_ids[row[:2]])), rel=0.05, abs=2
        )


def test_approx_distinct_patients_are_accurate_at_high_cardinality(spark):
    visits_df = spark.range(900_000).selectExpr(
        "string(id % 400000) AS patient_id",
        "string(id % 3) AS site",
        "'1/2/2026' AS appt_date",
        "'ATENDIDA' AS status",
    )
    grand_total = (
        patients.estimate_distinct_patients(visits_df)
        .where("period IS NULL AND site IS NULL")
        .first()
    )
    assert grand_total.patients == pytest.approx(400_000, rel=0.05)


@pytest.mark.parametrize(
    "scale, least_area, calibration", [("sf0.01", 0.56, 0.05), ("sf0.1", 0.62, 0.03)]
)
def test_no_show_model_meets_min_auc_and_is_calibrated(
    spark, data_root, scale, least_area, calibration
):
    scored = queries.no_show_model(spark, str(data_root / scale)).toPandas()
    n_positive = scored.no_show.sum()
    n_negative = (~scored.no_show).sum()
    auc = (
        scored.probability.rank()[scored.no_show].sum()
        - n_positive * (n_positive + 1) / 2
    ) / (n_positive * n_negative)
    assert auc >= least_area
    assert scored.probability.mean() == pytest.approx(
        scored.no_show.mean(), abs=calibration
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_wait_model_beats_median_baseline(spark, data_root, scale):
    data_dir = str(data_root / scale)
    history = wait_days.prepare_training_requests(
        read_table(spark, data_dir, "bookings")
    ).toPandas()
    median = history.wait_days[history.appt_date < CUT_OFF].median()
    scored = queries.wait_days_model(spark, data_dir).toPandas()
    assert len(scored) == (history.appt_date >= CUT_OFF).sum()
    mae = (scored.predicted_wait - scored.wait_days).abs().mean()
    assert mae <= 0.85 * (median - scored.wait_days).abs().mean()


@pytest.mark.parametrize("scale, ratio", [("sf0.01", 1.0), ("sf0.1", 0.9)])
def test_forecast_beats_site_mean_baseline(spark, data_root, scale, ratio):
    data_dir = str(data_root / scale)
    train_counts = defaultdict(int)
    daily_counts = defaultdict(int)
    for row in collect_dated_bookings(spark, data_dir):
        daily_counts[row.site, row.appt_date] += 1
        if row.site and row.appt_date < CUT_OFF:
            train_counts[row.site] += 1
    forecasts = queries.booking_demand_forecast(spark, data_dir).collect()
    assert len(forecasts) == 31 * len(train_counts)
    assert all(
        day.actual == daily_counts[day[:2]] and day.forecast >= 0 for day in forecasts
    )
    baseline_error = sum(
        abs(train_counts[day.site] / 90 - day.actual) for day in forecasts
    )
    assert (
        sum(abs(day.forecast - day.actual) for day in forecasts)
        < ratio * baseline_error
    )


def test_new_site_forecast_uses_only_its_active_period(spark):
    site_days = {
        "opened": range(8, 29),
        "days_old": range(26, 29),
        "mistyped": range(8, 29),
    }
    rows = [
        {"site": site, "appt_date": f"{day}/2/2026"}
        for site in site_days
        for day in site_days[site]
    ]
    bookings_df = table(
        spark, "bookings", rows * 100 + [{"site": "mistyped", "appt_date": "1/1/2000"}]
    )
    forecast_df = demand.forecast_daily_demand(
        bookings_df, CUT_OFF, CUT_OFF.replace(day=31)
    )
    assert values(forecast_df, "forecast") == [100] * 93


def test_forecast_has_no_leakage_from_forecast_period(spark, small):
    bookings_df = read_table(spark, small, "bookings")
    end_date = CUT_OFF.replace(day=31)
    without_march_df = bookings_df.where("NOT endswith(appt_date, '3/2026')")
    forecasts = [
        to_multiset(demand.forecast_daily_demand(df, CUT_OFF, end_date).drop("actual"))
        for df in (bookings_df, without_march_df)
    ]
    assert forecasts[0] == forecasts[1]


@pytest.mark.parametrize("history", ["awkward", "empty"])
def test_saved_models_score_unseen_bookings_without_target_leakage(
    spark, request, history, out
):
    train_df = read_table(spark, request.getfixturevalue(history), "bookings")
    outcomes = [
        {"status": "ATENDIDA", "admission_id": "I1"},
        {"status": "INCUMPLIDA"},
        {},
    ]
    unseen_df = table(
        spark, "bookings", [{"site": "NUEVA"} | outcome for outcome in outcomes]
    )

    model = no_show.train(no_show.build_booking_features(train_df), f"{out}/a")
    scores_df = no_show.score(
        no_show.build_booking_features(unseen_df), no_show.load(f"{out}/a")
    )
    assert to_multiset(scores_df) == to_multiset(
        no_show.score(no_show.build_booking_features(unseen_df), model)
    )
    (probability,) = set(values(scores_df, "probability"))
    assert 0 < probability < 1

    wait_days.train(wait_days.prepare_training_requests(train_df), f"{out}/b")
    waits_df = wait_days.score(
        wait_days.prepare_scoring_requests(unseen_df), wait_days.load(spark, f"{out}/b")
    )
    (predicted_wait,) = set(values(waits_df, "predicted_wait"))
    assert predicted_wait >= 0
