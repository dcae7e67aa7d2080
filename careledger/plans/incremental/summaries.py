"""Incrementally update the day-partitioned appointment summary for new bookings or lookup changes.

The day is part of both the slot key and the grouping key, so days can be recomputed independently.
"""

from __future__ import annotations

import uuid
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.functions.calendar import day_key
from careledger.functions.dates import parse_day_first
from careledger.operators.bloom import prefilter_by_keys
from careledger.operators.joins import having_partner, prune_to_batch_keys
from careledger.plans.appointments.inputs import AppointmentInputs, clean_report
from careledger.plans.appointments.services import (
    MAPPING_COLUMNS,
    fill_mapping,
    map_services,
    deduplicate_lookup,
)
from careledger.plans.appointments.summary import summarise
from careledger.plans.appointments.tallies import TALLY_INPUT_COLUMNS, tally_bookings
from careledger.plans.appointments.vocabulary import GROUP_KEYS, SLOT_KEYS
from careledger.plans.incremental.derived import IncrementalDailyView
from careledger.sinks.publication import Batch
from careledger.sinks.tables import StoredTable
from careledger.storage import ScratchSpace

# Manifest stamp key for the path of the lookup last used to build the stored summary.
_LOOKUP = "lookup"
# The grouping keys derived from the lookup. No measure depends on the lookup.
_SERVICE_LINE_KEYS = ("service_class", "service_line")


def _summarise_by_day(inputs: AppointmentInputs) -> DataFrame:
    return summarise(tally_bookings(inputs)).withColumn("day", day_key("appt_date"))


def _summarise_affected_days(
    bookings: DataFrame, agenda: DataFrame, services: DataFrame, many_ids: bool = False
) -> DataFrame:
    """Summarise bookings, pruning the agenda by ID because a matching row may have any date."""
    pruned_agenda = prune_to_batch_keys(
        agenda, bookings.filter("booking_id <> ''"), "booking_id", many_ids
    )
    return _summarise_by_day(AppointmentInputs(bookings, pruned_agenda, services))


def build_incremental_summary(
    agenda: DataFrame, services: DataFrame, root: str
) -> IncrementalDailyView:
    """Build a summary view of raw bookings. Late rows can relabel same-slot rows in other groups."""
    derive = partial(_summarise_affected_days, agenda=agenda, services=services)
    return IncrementalDailyView(
        agenda.sparkSession, root, parse_day_first("appt_date"), derive
    )


def ingest_load(
    inputs: AppointmentInputs, number: int, root: str
) -> IncrementalDailyView:
    """Idempotently add a numbered load of bookings to the summary, tracking ``last_load`` per day."""

    def derive(received: DataFrame) -> DataFrame:
        latest_loads = received.groupBy("day").agg(F.max("load").alias("last_load"))
        summary = _summarise_affected_days(received, inputs.agenda, inputs.services)
        # Safe to broadcast: there is only one row per affected day.
        return summary.join(F.broadcast(latest_loads), "day")

    view = IncrementalDailyView(
        inputs.agenda.sparkSession, root, parse_day_first("appt_date"), derive
    )
    view.absorb(
        inputs.bookings.withColumn("load", F.lit(number)), Batch(f"load-{number}")
    )
    return view


def publish_summary(inputs: AppointmentInputs, target: str) -> StoredTable:
    """Overwrite the table at ``target`` with the full summary and save a snapshot of its lookup."""
    table = StoredTable(inputs.bookings.sparkSession, target, key="day")
    stamps = _save_lookup(table, inputs.services)
    snapshot_inputs = replace(inputs, services=_read_saved_lookup(table, stamps))
    table.overwrite(_summarise_by_day(snapshot_inputs), stamps=stamps)
    return table


def _save_lookup(table: StoredTable, services: DataFrame) -> dict[str, str]:
    path = f"lookups/{uuid.uuid4().hex}"
    services.write.parquet(f"{table.root}/{path}")
    return {_LOOKUP: path}


def _read_saved_lookup(table: StoredTable, stamps: dict[str, str]) -> DataFrame:
    return table.spark.read.parquet(f"{table.root}/{stamps[_LOOKUP]}")


def restate_summary(
    inputs: AppointmentInputs, new_lookup: DataFrame, target: str
) -> DataFrame:
    """Restate a summary published from ``inputs`` using ``new_lookup``.

    The new lookup is compared with the one last used to build the stored summary and replaces it
    in the same commit, so edits can be chained, replayed or reverted.

    Only day partitions containing a remapped service are overwritten. Within them, service lines
    that gain or lose a service are recomputed and other groups are carried over unchanged. Returns
    the groups whose appointment count changed, with ``assigned_before`` and ``assigned_after``.
    """
    spark = new_lookup.sparkSession
    table = StoredTable(spark, target, key="day")
    old_inputs = replace(
        inputs, services=_read_saved_lookup(table, table.manifest().stamps)
    )
    stamps = _save_lookup(table, new_lookup)
    new_lookup = _read_saved_lookup(table, stamps)
    day = day_key(parse_day_first("appt_date"))
    days = table.keys_of(
        _find_remapped_services(old_inputs, new_lookup)
        .select(day.alias("day"))
        .dropna()
    )
    lines = ScratchSpace(spark, "lines").materialise(
        _find_changed_service_lines(old_inputs.services, new_lookup)
    )
    filter_by_lines = partial(
        having_partner, other=lines, on=_SERVICE_LINE_KEYS, row_id=GROUP_KEYS
    )
    before = table.read(days)
    candidates = inputs.bookings.filter(day.isin(days))
    with ScratchSpace(spark, "restated") as scratch:
        affected = scratch.materialise(
            _select_affected_bookings(lines, candidates, new_lookup)
        )
        recomputed = filter_by_lines(
            _summarise_affected_days(affected, inputs.agenda, new_lookup, many_ids=True)
        )
        table.replace(
            recomputed.unionByName(filter_by_lines(before, keep=False)), days, stamps
        )
    return _find_changed_groups(
        filter_by_lines(before), filter_by_lines(table.read(days))
    )


def _find_changed_service_lines(
    old_lookup: DataFrame, new_lookup: DataFrame
) -> DataFrame:
    """Return the service classes and lines that gain or lose a service between the two lookups."""
    columns = ["service_key", *_SERVICE_LINE_KEYS]
    old, new = (
        fill_mapping(deduplicate_lookup(lookup)).select(columns)
        for lookup in (old_lookup, new_lookup)
    )
    return (
        old.unionByName(new)
        .groupBy(columns)
        .count()
        .filter("count = 1")
        .select(*_SERVICE_LINE_KEYS)
    )


def _select_affected_bookings(
    lines: DataFrame, bookings: DataFrame, services: DataFrame
) -> DataFrame:
    """Select raw bookings on these service lines, plus same-slot bookings that affect their labels.

    The result may include false positives. Aggregating it gives incomplete groups for other lines.
    """
    slot_hash = F.xxhash64(
        *[parse_day_first(name) if name == "appt_date" else name for name in SLOT_KEYS]
    )
    keyed_bookings = bookings.select(*TALLY_INPUT_COLUMNS, slot_hash.alias("slot"))
    mapped = map_services(
        clean_report(keyed_bookings, ["row_ord", "service", "slot"]), services
    )
    matched = having_partner(
        fill_mapping(mapped), lines, _SERVICE_LINE_KEYS, row_id=["row_ord"]
    )
    return prefilter_by_keys(keyed_bookings, matched, "slot").drop("slot")


def _find_remapped_services(
    inputs: AppointmentInputs, new_lookup: DataFrame
) -> DataFrame:
    """Return the booked (date, service) pairs whose mapping differs between the two lookups."""
    booked_services = inputs.bookings.groupBy("appt_date", "service").agg(
        F.min("row_ord").alias("row_ord")
    )
    old_mappings = map_services(clean_report(booked_services), inputs.services).select(
        *booked_services.columns, F.struct(*MAPPING_COLUMNS).alias("was")
    )
    return map_services(old_mappings, new_lookup).filter(
        F.struct(*MAPPING_COLUMNS) != F.col("was")
    )


def _find_changed_groups(before: DataFrame, after: DataFrame) -> DataFrame:
    combined = before.selectExpr(
        *GROUP_KEYS, "assigned AS was", "0L AS now"
    ).unionByName(after.selectExpr(*GROUP_KEYS, "0L AS was", "assigned AS now"))
    totals = combined.groupBy(*GROUP_KEYS).agg(
        F.sum("was").alias("assigned_before"), F.sum("now").alias("assigned_after")
    )
    return totals.filter("assigned_before <> assigned_after")
