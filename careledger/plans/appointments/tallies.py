"""Bookings weighted by agenda match count, used as the input to every aggregate report.

The detail report repeats a booking once per matching agenda row. Aggregate reports only need the
number of copies, so the agenda is pre-aggregated to one row per booking id. This avoids join
fan-out: an id that is skewed in both reports costs the sum of its row counts, not their product.

Each tally row has the weights ``copies``, ``extra_copies`` and ``normal_copies`` (the last two are
null if no copy has an assignment type). ``rebooking`` labels the first copy and ``copy_rebooking``
labels the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.operators.joins import skew_left_join
from careledger.plans.appointments.detail import prepare_agenda_for_join
from careledger.plans.appointments.inputs import (
    AppointmentInputs,
    clean_report,
    with_wait_days,
)
from careledger.plans.appointments.services import fill_mapping, map_services
from careledger.plans.appointments.slots import (
    SLOT_INPUT_COLUMNS,
    duplicate_booking_label,
    label_rebookings,
    sample_bookings,
)
from careledger.plans.appointments.vocabulary import EXTRA, NORMAL

TALLY_INPUT_COLUMNS = (
    *SLOT_INPUT_COLUMNS,
    "payer",
    "booked_on",
    "visit_type",
    "affiliation",
    "service",
)

_ASSIGNMENT_COUNT_EXPRS = {
    "extra_copies": f"int(assignment_type = '{EXTRA}')",
    "normal_copies": f"int(assignment_type = '{NORMAL}')",
}


def tally_bookings(inputs: AppointmentInputs, labelled: bool = True) -> DataFrame:
    """Return one weighted row per booking. ``labelled=False`` skips labels to avoid a shuffle."""
    scope = inputs.scope
    join_keys = [*inputs.scope, "booking_id"]
    bookings = with_wait_days(
        clean_report(inputs.bookings, [*scope, *TALLY_INPUT_COLUMNS])
    )
    sample = sample_bookings(inputs.bookings, scope) if labelled else None
    if labelled:
        bookings = label_rebookings(bookings, scope, sample)
        bookings = bookings.withColumn("copy_rebooking", duplicate_booking_label())
    agenda_counts_df = (
        prepare_agenda_for_join(inputs.agenda, scope)
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("copies"),
            *[
                F.expr(f"sum({flag}) AS {name}")
                for name, flag in _ASSIGNMENT_COUNT_EXPRS.items()
            ],
        )
    )
    mapped_df = fill_mapping(map_services(bookings, inputs.services))
    return skew_left_join(
        mapped_df, agenda_counts_df, join_keys, row_id=["row_ord"], sample=sample
    ).fillna({"copies": 1})


def tally_detail(detail: DataFrame) -> DataFrame:
    """Convert existing detail rows to tally rows, each with a weight of 1."""
    weights = {"copies": "1L", "copy_rebooking": "rebooking", **_ASSIGNMENT_COUNT_EXPRS}
    return detail.withColumns(
        {name: F.expr(weight) for name, weight in weights.items()}
    )
