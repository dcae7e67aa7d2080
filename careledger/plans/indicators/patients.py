"""Patient access indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.functions.calendar import month_key
from careledger.operators.columns import union_by_name, blank_to_null, drop_null_keys
from careledger.operators.joins import skew_left_join
from careledger.operators.sequences import (
    preceding_count,
    preceding_max,
    preceding_sum,
    look_back,
)
from careledger.operators.skew import Sample
from careledger.plans.appointments.detail import prepare_agenda_for_join
from careledger.plans.appointments.inputs import (
    clean_report,
    parse_dates,
    with_wait_days,
)
from careledger.plans.appointments.vocabulary import ATTENDED, NO_SHOW

# An HLL sketch with 2^14 registers estimates a distinct count with a standard error of 0.8 percent.
_SKETCH_BITS = 14


def build_rebooking_episodes(bookings: DataFrame) -> DataFrame:
    """Group bookings per patient and specialty into episodes that end with an attended appointment.

    ``total_wait`` is measured from the episode's first booking, so cancelling and rebooking does not
    reset it. Bookings after the last attended one form an open episode with a null wait.
    """
    keys = ["patient_id", "specialty_name"]
    date_columns = ["booked_on", "appt_date"]
    cleaned = parse_dates(
        clean_report(bookings, ["row_ord", "status", *keys, *date_columns]),
        *date_columns,
    )
    is_attended = F.col("status") == ATTENDED
    attempts = look_back(
        drop_null_keys(cleaned, keys + date_columns),
        keys,
        ["appt_date", "row_ord"],
        finished=preceding_count(is_attended),
    )
    episodes = attempts.groupBy(*keys, F.expr("int(finished + 1) AS episode_no")).agg(
        F.count("*").alias("attempts"),
        F.min("booked_on").alias("first_booked_on"),
        F.max(F.when(is_attended, F.col("appt_date"))).alias("attended_on"),
    )
    return episodes.withColumn(
        "total_wait", F.datediff("attended_on", "first_booked_on")
    )


def find_discharge_follow_ups(stays: DataFrame, bookings: DataFrame) -> DataFrame:
    """Find the next attended appointment after each discharge and count the no-shows in between.

    Only appointments after the discharge date count. To avoid a range join, each patient's timeline
    is sorted by descending date, so the follow-up is the nearest preceding visit in the window. The
    number of no-shows in between is the difference of two running counts.
    """
    columns = ["row_ord", "patient_id", "appt_date", "status", "specialty_name"]
    cleaned = parse_dates(clean_report(bookings, columns), "appt_date")
    visit = F.when(F.col("status") == ATTENDED, F.struct("row_ord", "specialty_name"))
    daily_attendance = (
        drop_null_keys(cleaned, ["patient_id", "appt_date"])
        .filter(F.col("status").isin(ATTENDED, NO_SHOW))
        .groupBy("patient_id", F.col("appt_date").alias("day"))
        .agg(
            F.min(visit).alias("visit"),
            F.count_if(F.col("status") == NO_SHOW).alias("missed"),
        )
    )
    discharges = blank_to_null(stays, ["patient_id", "site"]).selectExpr(
        "stay_id", "site", "patient_id", "date(discharged_at) AS day"
    )
    timeline = union_by_name(discharges.filter("day IS NOT NULL"), daily_attendance)
    timeline = timeline.withColumn("nearness", -F.unix_date("day"))
    keys = ["patient_id"]
    order_by = ["nearness", F.isnull("stay_id"), "stay_id"]
    sample = Sample.of(timeline.select(*keys, "nearness", "stay_id"))
    with_no_shows = look_back(
        timeline, keys, order_by, sample, missed_later=preceding_sum("missed")
    )
    visit_struct = "struct(nearness, visit, missed_later + missed AS missed_since)"
    next_visit = preceding_max(F.expr(f"if(visit IS NULL, NULL, {visit_struct})"))
    with_next_visit = look_back(with_no_shows, keys, order_by, sample, next=next_visit)
    return with_next_visit.filter("stay_id IS NOT NULL").selectExpr(
        "stay_id",
        "site",
        "day AS discharged_on",
        "next.visit.row_ord AS followup_row_ord",
        "next.visit.specialty_name AS followup_specialty",
        "nearness - next.nearness AS days_to_followup",
        "missed_later - coalesce(next.missed_since, 0) AS no_shows",
    )


def compute_access_by_locality(bookings: DataFrame, agenda: DataFrame) -> DataFrame:
    """Aggregate attendance, no-shows and wait times per month, locality and nationality.

    A booking counts once per agenda match, as in the appointment detail, but is weighted by its
    match count instead of being duplicated. A null locality or nationality forms its own group.
    """
    dimensions = ["locality_name", "nationality"]
    columns = [
        "row_ord",
        "booking_id",
        "patient_id",
        "status",
        "booked_on",
        "appt_date",
    ]
    cleaned = with_wait_days(clean_report(bookings, columns)).filter(
        "appt_date IS NOT NULL"
    )
    match_counts = (
        prepare_agenda_for_join(agenda)
        .groupBy("booking_id", *dimensions)
        .agg(F.count("*").alias("copies"))
    )
    weighted = skew_left_join(
        cleaned, match_counts, ["booking_id"], row_id=["row_ord"], other_id=dimensions
    )
    measures = [
        "sum(copies) AS appointments",
        "count(DISTINCT patient_id) AS patients",
        f"sum(if(status = '{ATTENDED}', copies, 0)) AS attended",
        f"sum(if(status = '{NO_SHOW}', copies, 0)) AS no_show",
        "try_divide(sum(copies * wait_days), sum(if(wait_days IS NULL, 0, copies))) AS mean_wait",
    ]
    grouped = weighted.fillna({"copies": 1}).groupBy(
        month_key("appt_date").alias("period"), *dimensions
    )
    return grouped.agg(*map(F.expr, measures)).selectExpr(
        "* EXCEPT (mean_wait)",
        "try_divide(no_show, attended + no_show) AS no_show_rate",
        "mean_wait",
    )


def estimate_distinct_patients(bookings: DataFrame) -> DataFrame:
    """Estimate distinct patients seen per month and site, with subtotals and a grand total.

    HyperLogLog sketches are built once and merged for each total, which avoids double-counting
    patients. A null key marks a total row.
    """
    columns = ["patient_id", "site", "appt_date", "status"]
    cleaned = parse_dates(clean_report(bookings, columns), "appt_date")
    visits = drop_null_keys(cleaned.filter(F.col("status") == ATTENDED), columns)
    sketches = visits.groupBy(month_key("appt_date").alias("period"), "site").agg(
        F.count("*").alias("visits"),
        F.hll_sketch_agg("patient_id", _SKETCH_BITS).alias("sketch"),
    )
    return sketches.cube("period", "site").agg(
        F.sum("visits").alias("visits"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("patients"),
    )
