"""Entry points that compute each indicator from the tables in a data directory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from careledger.plans.appointments.inputs import AppointmentInputs
from careledger.plans.appointments.tallies import tally_bookings
from careledger.plans.indicators import (
    census,
    contracts,
    inpatient,
    patients,
    pharmacy,
    slots,
    waits,
)
from careledger.sources.tables import read_table

FIRST_DAY = dt.date(2025, 12, 1)
LAST_DAY = dt.date(2026, 3, 31)


def wait_indicator_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly wait time statistics per site, specialty group and visit type."""
    inputs = AppointmentInputs.from_tables(spark, data_dir)
    return waits.compute_monthly_wait_stats(tally_bookings(inputs, labelled=False))


def wait_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily and 28-day rolling mean first-visit wait per site and specialty."""
    return waits.compute_first_visit_trend(read_table(spark, data_dir, "bookings"))


def wait_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate p50, p90 and p99 wait times per month and specialty."""
    return waits.approximate_percentiles(read_table(spark, data_dir, "bookings"))


def preferred_date_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay from preferred date to appointment per month, site and specialty."""
    return waits.compute_preferred_date_delay(read_table(spark, data_dir, "bookings"))


def slot_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open, booked and attended agenda minutes per month, site and doctor."""
    return slots.compute_utilisation(read_table(spark, data_dir, "agenda"))


def cancelled_slot_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often cancelled slots are rebooked and subsequently attended."""
    return slots.compute_cancellation_recovery(read_table(spark, data_dir, "bookings"))


def patient_rebooking_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's total wait for a specialty, across cancellations and no-shows."""
    return patients.build_rebooking_episodes(read_table(spark, data_dir, "bookings"))


def locality_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attendance, no-shows and wait times per month, locality and nationality."""
    return patients.compute_access_by_locality(
        read_table(spark, data_dir, "bookings"), read_table(spark, data_dir, "agenda")
    )


def distinct_patients_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate count of distinct patients seen per month and site, with totals."""
    return patients.estimate_distinct_patients(read_table(spark, data_dir, "bookings"))


def readmission_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay with the index stay of its readmission chain."""
    return inpatient.build_readmission_chains(read_table(spark, data_dir, "discharges"))


def inpatient_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discharges, length of stay, readmissions and consultations per month and site."""
    return inpatient.compute_monthly_metrics(
        read_table(spark, data_dir, "discharges"),
        read_table(spark, data_dir, "inpatient_consults"),
    )


def pharmacy_stock_cover(
    spark: SparkSession,
    data_dir: str,
    first_day: dt.date = FIRST_DAY,
    last_day: dt.date = LAST_DAY,
) -> DataFrame:
    """Return days of stock cover per store and drug."""
    issues, stock = (
        read_table(spark, data_dir, name)
        for name in ("pharmacy_issues", "pharmacy_stock")
    )
    return pharmacy.compute_stock_cover(issues, stock, first_day, last_day)


def pharmacy_expiry_risk(
    spark: SparkSession,
    data_dir: str,
    first_day: dt.date = FIRST_DAY,
    last_day: dt.date = LAST_DAY,
) -> DataFrame:
    """Return the units and value per lot that will expire unused at the current consumption rate."""
    issues, stock = (
        read_table(spark, data_dir, name)
        for name in ("pharmacy_issues", "pharmacy_stock")
    )
    return pharmacy.compute_expiry_risk(issues, stock, first_day, last_day)


def bed_occupancy_daily(
    spark: SparkSession, data_dir: str, last_day: dt.date = LAST_DAY
) -> DataFrame:
    """Return admissions, discharges, and end-of-day and peak occupancy per day, site and ward."""
    return census.compute_bed_occupancy(
        read_table(spark, data_dir, "discharges"), last_day
    )


def waiting_list_daily(
    spark: SparkSession,
    data_dir: str,
    first_day: dt.date = FIRST_DAY,
    last_day: dt.date = LAST_DAY,
) -> DataFrame:
    """Return pending appointments and days waited per day, site and specialty."""
    return census.compute_waiting_list(
        read_table(spark, data_dir, "bookings"), first_day, last_day
    )


def discharge_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each discharge with the patient's next attended appointment and no-shows in between."""
    stays, bookings = (
        read_table(spark, data_dir, name) for name in ("discharges", "bookings")
    )
    return patients.find_discharge_follow_ups(stays, bookings)


def obligations_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return obligations, commitments and amounts per contract and fiscal year."""
    return contracts.compute_obligation_totals(
        read_table(spark, data_dir, "obligations")
    )
