"""Inpatient indicators: readmissions, readmission chains and monthly metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.functions.calendar import month_key
from careledger.functions.dates import elapsed_seconds
from careledger.functions.expressions import sum_or_zero
from careledger.operators.ancestry import find_roots
from careledger.operators.columns import union_by_name, drop_null_keys
from careledger.operators.joins import skew_left_join, merge_measures
from careledger.operators.sequences import preceding_max, look_back
from careledger.storage import ScratchSpace

READMISSION_DAYS = 15

_TIMELINE_COLUMNS = ("stay_id", "patient_id", "admitted_at", "discharged_at")


def with_previous_stay(
    stays: DataFrame, earlier: DataFrame | None = None, scope: Sequence[str] = ()
) -> DataFrame:
    """Add ``previous_stay_id``, which is null unless the stay is a readmission.

    The previous stay belongs to the same patient, was admitted strictly earlier and was discharged
    0 to 15 days before this admission. The latest discharge is selected, with ties broken by highest
    id. Candidates come from ``earlier``, which defaults to ``stays``.

    To avoid a self-join, each discharge is placed on the patient's timeline at the earliest time it
    could precede an admission, and a running maximum gives each admission its latest discharge.
    """
    keys = [*scope, "patient_id"]
    discharges = drop_null_keys(
        stays if earlier is None else earlier, _TIMELINE_COLUMNS
    ).selectExpr(
        *keys,
        "stay_id",
        "greatest(discharged_at, admitted_at + INTERVAL 1 MICROSECOND) AS _at",
        "false AS _admits",
        "struct(discharged_at, stay_id) AS _discharge",
    )
    admissions = stays.selectExpr("*", "admitted_at AS _at", "true AS _admits")
    timeline = look_back(
        union_by_name(admissions, discharges),
        keys,
        ["_at", "_admits", "stay_id"],
        _last=preceding_max("_discharge"),
    )
    is_readmission = (
        f"_last.discharged_at >= admitted_at - INTERVAL {READMISSION_DAYS} DAYS"
    )
    return timeline.filter("_admits").selectExpr(
        *stays.columns, f"if({is_readmission}, _last.stay_id, NULL) AS previous_stay_id"
    )


def build_readmission_chains(stays: DataFrame) -> DataFrame:
    """Return each stay's chain root (``index_stay_id``), ``depth`` and chain size."""
    linked_stays = with_previous_stay(stays.select(*_TIMELINE_COLUMNS)).select(
        "stay_id", "previous_stay_id"
    )
    edges = ScratchSpace(stays.sparkSession, "readmissions").materialise(linked_stays)
    roots = find_roots(edges, "stay_id", "previous_stay_id")
    readmission_counts = roots.groupBy("root").agg(F.count("*").alias("readmissions"))
    with_root = edges.join(roots, "stay_id", "left").withColumn(
        "root", F.coalesce("root", "stay_id")
    )
    return skew_left_join(
        with_root, readmission_counts, ["root"], row_id=["stay_id"]
    ).selectExpr(
        "stay_id",
        "previous_stay_id",
        "root AS index_stay_id",
        "int(coalesce(depth, 0)) AS depth",
        "1 + coalesce(readmissions, 0) AS chain_stays",
    )


def _non_negative_elapsed_seconds(start: str, end: str) -> Column:
    return F.when(F.col(end) >= F.col(start), elapsed_seconds(start, end))


def compute_monthly_metrics(stays: DataFrame, consults: DataFrame) -> DataFrame:
    """Aggregate discharges, length of stay, readmissions and consults per discharge month and site.

    Null and negative durations are excluded from the means.
    """
    response_seconds = _non_negative_elapsed_seconds(
        "requested_at", "answered_at"
    ).alias("response")
    consults_per_stay = (
        drop_null_keys(consults, ["stay_id"])
        .select("stay_id", "consult_id", response_seconds)
        .distinct()
        .groupBy("stay_id")
        .agg(
            F.count("*").alias("consults"),
            F.count("response").alias("answered"),
            F.sum("response").alias("response"),
        )
    )
    discharged = with_previous_stay(
        stays.filter("discharged_at IS NOT NULL").select(*_TIMELINE_COLUMNS, "site")
    )
    stay_seconds = _non_negative_elapsed_seconds("admitted_at", "discharged_at")
    grouped = merge_measures(discharged, [consults_per_stay], ["stay_id"]).groupBy(
        month_key("discharged_at").alias("period"), "site"
    )
    return grouped.agg(
        F.count("*").alias("stays"),
        F.try_divide(
            F.sum(stay_seconds).cast("double"), F.count(stay_seconds) * 86400
        ).alias("mean_stay_days"),
        F.count("previous_stay_id").alias("readmissions"),
        sum_or_zero("consults").alias("consults"),
        F.expr(
            "try_divide(double(sum(response)), sum(answered) * 3600) AS mean_response_hours"
        ),
    )
