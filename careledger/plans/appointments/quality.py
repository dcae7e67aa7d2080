"""Data quality checks on both reports and the service lookup, to support fixes at the source."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.functions.dates import (
    duration_minutes,
    is_day_first,
    is_duration,
    parse_day_first,
)
from careledger.functions.text import normalise_key, title_case
from careledger.operators.columns import union_by_name, filter_incomplete_rows
from careledger.operators.nearest import with_nearest_word
from careledger.operators.pivots import group_count
from careledger.plans.appointments.detail import select_open_slots
from careledger.plans.appointments.inputs import (
    AppointmentInputs,
    clean_report,
    parse_dates,
)
from careledger.plans.appointments.services import MAPPING_COLUMNS, deduplicate_lookup
from careledger.plans.appointments.tallies import tally_bookings
from careledger.plans.appointments.vocabulary import CATEGORIES
from careledger.sinks.tables import StoredTable

_PARSERS = {
    "booked_on": parse_day_first,
    "appt_date": parse_day_first,
    "birth_date": parse_day_first,
    "preferred_date": parse_day_first,
    "duration": duration_minutes,
}
_VALIDATORS = {parse_day_first: is_day_first, duration_minutes: is_duration}


class InvalidValueError(ValueError):
    """Raised when a report contains a date or duration that cannot be parsed."""


def _union_tagged_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    return union_by_name(
        *[df.withColumn("report", F.lit(name)) for name, df in reports.items()]
    )


def has_invalid_value() -> Column:
    """Return a predicate matching rows of either report with an invalid date or duration."""
    return F.greatest(
        *[(F.col(n) != "") & ~_VALIDATORS[parse](n) for n, parse in _PARSERS.items()]
    )


def find_invalid_rows(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return the full rows with an invalid date or duration, tagged with their ``report``."""
    return _union_tagged_reports(reports).filter(has_invalid_value())


def invalid_values(invalid_df: DataFrame) -> DataFrame:
    """Unpivot the output of :func:`find_invalid_rows` to one row per invalid value."""
    invalid_cols = {
        n: F.when(parse(n).isNull(), F.col(n)) for n, parse in _PARSERS.items()
    }
    return (
        invalid_df.withColumns(invalid_cols)
        .unpivot(["report", "row_ord"], list(_PARSERS), "column_name", "raw_value")
        .filter("raw_value <> ''")
    )


def require_valid(invalid_df: DataFrame) -> None:
    """Raise if :func:`find_invalid_rows` returned any rows, giving one invalid value's location."""
    if row := invalid_values(invalid_df).first():
        raise InvalidValueError(
            f"{row.report} row {row.row_ord}: invalid {row.column_name}"
        )


def validate_reports(
    reports: Mapping[str, DataFrame], review_folder: str, strict: bool = False
) -> DataFrame:
    """Copy invalid rows to a review table and return their invalid values.

    With ``strict``, raise after writing the table if any value is invalid.
    """
    invalid_df = find_invalid_rows(reports)
    review_table = StoredTable(invalid_df.sparkSession, review_folder, key="report")
    review_table.overwrite(invalid_df)
    if strict:
        require_valid(review_table.read())
    return invalid_values(review_table.read())


def category_spellings(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Count raw category values, adding the title-cased form and whether the summary supports it."""
    unpivoted_reports = {
        name: df.unpivot(
            [], [c for c in CATEGORIES if c in df.columns], "column_name", "raw_value"
        )
        for name, df in reports.items()
    }
    keys = ["report", "column_name", "raw_value"]
    known_value_checks = [
        F.when(F.col("column_name") == name, F.col("clean_value").isin(*values))
        for name, values in CATEGORIES.items()
    ]
    return (
        group_count(
            _union_tagged_reports(unpivoted_reports).filter("raw_value <> ''"), keys
        )
        .withColumn("clean_value", title_case("raw_value"))
        .select(
            *keys,
            "clean_value",
            F.coalesce(*known_value_checks).alias("known"),
            "row_count",
        )
    )


def reconcile_ids(bookings: DataFrame, agenda: DataFrame) -> DataFrame:
    """Find booking IDs mismatched between reports, which lose enrichment or inflate the summary.

    Both reports go through a single aggregation, avoiding join fan-out on duplicate IDs.
    """
    combined_df = _union_tagged_reports(
        {"bookings": bookings, "agenda": agenda}
    ).filter("booking_id <> ''")
    parsed_df = parse_dates(
        clean_report(combined_df, ["report", "booking_id", "appt_date", "status"]),
        "appt_date",
    )
    issue_sql = """
        CASE WHEN agenda_rows = 0 THEN 'missing_in_agenda'
             WHEN booking_rows = 0 THEN 'missing_in_bookings'
             WHEN booking_rows > 1 OR agenda_rows > 1 THEN 'repeated'
             WHEN appt_date_differs THEN 'date_differs'
             WHEN status_differs THEN 'status_differs' END AS issue"""
    id_stats_df = parsed_df.groupBy("booking_id").agg(
        F.expr("count_if(report = 'bookings') AS booking_rows"),
        F.expr("count_if(report = 'agenda') AS agenda_rows"),
        *[
            F.expr(f"count({name}) = 1 OR min({name}) <> max({name}) AS {name}_differs")
            for name in ("appt_date", "status")
        ],
    )
    classified_df = id_stats_df.selectExpr(
        "booking_id", "booking_rows", "agenda_rows", issue_sql
    )
    return classified_df.filter("issue IS NOT NULL")


def lookup_worklist(inputs: AppointmentInputs) -> DataFrame:
    """Summarise the unmapped audit by service, suggesting the closest lookup key when absent."""
    booked_df = (
        tally_bookings(inputs, labelled=False)
        .filter("incomplete")
        .select("service", "copies")
    )
    unbooked_df = select_open_slots(inputs.agenda).select(
        normalise_key("service").alias("service"), F.lit(1).alias("copies")
    )
    lookup_df = deduplicate_lookup(inputs.services)
    by_service = (
        booked_df.unionByName(unbooked_df)
        .filter("service IS NOT NULL")
        .groupBy("service")
    )
    mapped_df = by_service.agg(F.sum("copies").alias("row_count")).join(
        lookup_df.withColumn("known", F.lit(True)), "service", "left"
    )
    worklist_df = filter_incomplete_rows(mapped_df, MAPPING_COLUMNS).selectExpr(
        "service",
        "if(known, 'incomplete', 'absent') AS reason",
        "row_count",
        "if(service_class IS NULL, row_count, 0) AS unclassified_rows",
        "if(known, NULL, service) AS text",
    )
    suggestions_df = with_nearest_word(
        worklist_df, lookup_df.selectExpr("service AS word")
    )
    return suggestions_df.drop("text").withColumnRenamed("word", "nearest_service")
