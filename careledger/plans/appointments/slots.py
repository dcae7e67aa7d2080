"""Rebooking labels for slots that were booked more than once.

Bookings within a slot are ordered by booking id (as a string), then by position in the report. A
booking that follows a cancellation is labelled rebooked. A cancellation that follows any other
booking is labelled not rebooked. All remaining bookings are labelled with their own status.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.functions.expressions import all_not_null
from careledger.operators.sequences import LookBack, look_back, nulls_last, previous_row
from careledger.operators.skew import Sample, is_small
from careledger.plans.appointments.inputs import clean_report, parse_dates
from careledger.plans.appointments.vocabulary import (
    CANCELLED,
    NOT_REBOOKED,
    REBOOKED,
    SLOT_KEYS,
)

SLOT_INPUT_COLUMNS = ("row_ord", "booking_id", "status", *SLOT_KEYS)


def select_slot_columns(bookings: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Select and clean the raw booking columns needed for slot labelling."""
    return parse_dates(
        clean_report(bookings, [*scope, *SLOT_INPUT_COLUMNS]), "appt_date"
    )


def sample_bookings(bookings: DataFrame, scope: Sequence[str] = ()) -> Sample | None:
    """Sample raw bookings once to detect skewed slots and ids. Return None for small inputs."""
    return (
        None if is_small(bookings) else Sample.of(select_slot_columns(bookings, scope))
    )


def with_slot_aggregates(
    bookings: DataFrame,
    scope: Sequence[str] = (),
    sample: Sample | None = None,
    **aggregates: LookBack,
) -> DataFrame:
    """Add window aggregates over the preceding bookings in the same slot."""
    order_by = [*nulls_last("booking_id"), "row_ord"]
    return look_back(bookings, [*scope, *SLOT_KEYS], order_by, sample, **aggregates)


def label_rebookings(
    bookings: DataFrame, scope: Sequence[str] = (), sample: Sample | None = None
) -> DataFrame:
    """Add ``repeats_previous`` and ``rebooking`` to cleaned bookings with a parsed ``appt_date``.

    A booking with a null in any slot key is treated as the only booking in its slot.
    """
    has_previous = all_not_null([*SLOT_KEYS, "_previous"])
    label = (
        F.when(has_previous & (F.col("_previous.status") == CANCELLED), REBOOKED)
        .when(has_previous & (F.col("status") == CANCELLED), NOT_REBOOKED)
        .otherwise(F.col("status"))
    )
    lagged_df = with_slot_aggregates(
        bookings, scope, sample, _previous=previous_row("status")
    )
    return lagged_df.withColumns(
        {"repeats_previous": has_previous, "rebooking": label}
    ).drop("_previous")


def duplicate_booking_label() -> Column:
    """Build the label for a booking's second and later copies when the agenda join fans out.

    Each duplicate follows a copy of the same booking in its slot, so its label needs no window.
    Slots can therefore be labelled before the agenda join, regardless of its cardinality.
    """
    follows_cancellation = all_not_null(SLOT_KEYS) & (F.col("status") == CANCELLED)
    return F.when(follows_cancellation, REBOOKED).otherwise(F.col("status"))


def slot_labels(bookings: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one labelled row for each row from :func:`select_slot_columns`."""
    labelled_df = label_rebookings(bookings)
    return labelled_df.select(
        *passthrough_columns, "row_ord", "status", "repeats_previous", "rebooking"
    )
