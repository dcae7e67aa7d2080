"""Reports grouped by payer, day, service class, site and service line, each in one aggregation.

A measure conditioned on a category is null, not 0, when that category is null in all of the group's
relevant rows. Comparisons with null return null and a sum of nulls is null, so the expressions
below need no explicit null check.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.functions.calendar import month_key
from careledger.operators.columns import drop_null_keys
from careledger.operators.pivots import Crosstab, crosstab
from careledger.plans.appointments import vocabulary as words
from careledger.plans.appointments.vocabulary import GROUP_KEYS

SUMMARY_MEASURES = (
    "scheduled",
    "effective",
    "assigned",
    "rebooked",
    "cancelled",
    "not_seen",
    "no_show",
    "attended_first",
    "attended_followup",
    "aff_linked",
    "aff_subsidised",
    "aff_contributory",
    "aff_other",
    "booked_first",
    "wait_first",
    "booked_followup",
    "wait_followup",
)
APPOINTMENTS_PER_HOUR = 3

_STATUSES = {
    "attended": words.ATTENDED,
    "cancelled": words.CANCELLED,
    "not_seen": words.NOT_SEEN,
    "no_show": words.NO_SHOW,
}
_SLOT_LABELS = {"not_rebooked": words.NOT_REBOOKED, "rebooked": words.REBOOKED}
_VISITS = {
    "first": words.FIRST_VISIT,
    "followup": words.FOLLOW_UP,
    "referral": words.REFERRAL,
}
_AFFILIATIONS = {
    "linked": words.LINKED,
    "subsidised": words.SUBSIDISED,
    "contributory": words.CONTRIBUTORY,
    "other": words.OTHER,
}


def _if_attended(weight: str) -> str:
    return f"if(status = '{words.ATTENDED}', {weight}, NULL)"


def _build_category_measures(
    category: str, values: Mapping[str, str], prefix: str, weight: str
) -> dict[str, str]:
    """Build one SQL expression per category value that sums ``weight`` over the matching rows."""
    return {
        prefix + n: f"sum({weight} * int({category} = '{v}'))"
        for n, v in values.items()
    }


def _label_count_expr(predicate: str) -> str:
    duplicate_count = f"if(copy_rebooking {predicate}, copies - 1, 0)"
    return f"sum(int(rebooking {predicate}) + {duplicate_count})"


_ASSIGNED = {"assigned": "sum(copies)"}
_ATTENDED_MEASURES = {
    **_build_category_measures(
        "visit_type", _VISITS, "attended_", _if_attended("copies")
    ),
    **_build_category_measures(
        "affiliation", _AFFILIATIONS, "aff_", _if_attended("copies")
    ),
    "attended_extra": f"sum({_if_attended('extra_copies')})",
    "attended_normal": f"sum({_if_attended('normal_copies')})",
}
_BOOKING_WAIT_MEASURES = {
    **_build_category_measures("visit_type", _VISITS, "booked_", "copies"),
    **_build_category_measures(
        "visit_type", _VISITS, "wait_", "copies * coalesce(wait_days, 0)"
    ),
}


def _aggregate_by_group(
    tallies: DataFrame, measures: Mapping[str, str], scope: Sequence[str] = ()
) -> DataFrame:
    grouped = drop_null_keys(tallies, GROUP_KEYS).groupBy(*scope, *GROUP_KEYS)
    return grouped.agg(
        *[F.expr(f"{measure} AS {name}") for name, measure in measures.items()]
    )


def summarise(
    tallies: DataFrame,
    scope: Sequence[str] = (),
    *,
    fill_missing: bool = False,
    extras: bool = False,
) -> DataFrame:
    """Build the 22-column summary, dropping rows with a null group key, including open slots.

    ``effective`` is the assigned count minus repeat bookings of a slot, attended extras and
    patients not seen. These deductions can overlap, so the result may be negative.
    ``fill_missing`` fills null measures with 0 before computing derived columns. ``extras`` adds
    five derived columns.
    """
    measures = {
        **_ASSIGNED,
        **_build_category_measures("status", _STATUSES, "", "copies"),
        **{
            name: _label_count_expr(f"= '{label}'")
            for name, label in _SLOT_LABELS.items()
        },
        **_ATTENDED_MEASURES,
        **_BOOKING_WAIT_MEASURES,
    }
    if fill_missing:
        measures = {
            name: f"coalesce({measure}, 0)" for name, measure in measures.items()
        }
    derived_columns = {
        "scheduled": F.col("assigned"),
        "effective": F.expr(
            "assigned - rebooked - not_rebooked - attended_extra - not_seen"
        ),
    }
    aggregated_df = _aggregate_by_group(tallies, measures, scope).withColumns(
        derived_columns
    )
    summary = aggregated_df.selectExpr(*scope, *GROUP_KEYS, *SUMMARY_MEASURES)
    return (
        with_consistency_checks(with_mean_waits(with_reported_hours(summary)))
        if extras
        else summary
    )


def with_reported_hours(summary: DataFrame) -> DataFrame:
    """Add ``reported_hours`` using a fixed appointments-per-hour rate, not actual durations."""
    return summary.withColumn(
        "reported_hours", F.col("assigned") / APPOINTMENTS_PER_HOUR
    )


def with_mean_waits(summary: DataFrame) -> DataFrame:
    """Add mean wait days for first visits and follow-ups, or 0 where the booking count is 0."""
    return summary.withColumns(
        {
            f"mean_wait_{visit_type}": F.expr(
                f"if(booked_{visit_type} = 0, 0, wait_{visit_type} / booked_{visit_type})"
            )
            for visit_type in ("first", "followup")
        }
    )


def with_consistency_checks(summary: DataFrame) -> DataFrame:
    """Flag groups whose visit type or affiliation counts are null or do not match their totals."""
    checks = {
        "visit_check": "booked_first + booked_followup = assigned",
        "affiliation_check": """aff_linked + aff_subsidised + aff_contributory + aff_other
                                = attended_first + attended_followup""",
    }
    return summary.withColumns(
        {n: F.expr(f"if({c}, 'Ok', 'Error')") for n, c in checks.items()}
    )


def count_statuses(tallies: DataFrame) -> DataFrame:
    """Count appointments by recognised status, omitting groups where every status is null."""
    return _aggregate_by_group(
        tallies.filter("status IS NOT NULL"),
        _build_category_measures("status", _STATUSES, "", "copies"),
    )


def count_rebooking_labels(tallies: DataFrame) -> DataFrame:
    """Count appointments by rebooking label, omitting groups where every label is null."""
    labels = _STATUSES | _SLOT_LABELS
    measures = {
        name: _label_count_expr(f"= '{label}'") for name, label in labels.items()
    }
    measures["other_label"] = _label_count_expr(f"NOT IN {tuple(labels.values())}")
    return _aggregate_by_group(tallies, measures).filter("other_label IS NOT NULL")


def compute_attended_breakdown(tallies: DataFrame) -> DataFrame:
    """Count attended appointments by visit type, affiliation and assignment type in wide format."""
    attended_measure = {"attended": f"coalesce(sum({_if_attended('copies')}), 0)"}
    return _aggregate_by_group(
        tallies, _ASSIGNED | attended_measure | _ATTENDED_MEASURES
    )


def compute_waits_by_visit_type(tallies: DataFrame) -> DataFrame:
    """Compute booking counts and total and mean waits by visit type, including cancellations."""
    return with_mean_waits(_aggregate_by_group(tallies, _BOOKING_WAIT_MEASURES))


def build_status_crosstab(tallies: DataFrame) -> Crosstab:
    """Build a crosstab of groups by observed status, including values the summary ignores."""
    return crosstab(
        tallies,
        GROUP_KEYS,
        "status",
        required=words.CATEGORIES["status"],
        value="copies",
    )


def roll_up_months(summary: DataFrame) -> DataFrame:
    """Roll up a zero-filled summary by month, site and service line; ``depth`` 0 is the total."""
    rollup_keys = ["period", "site", "service_line"]
    sum_exprs = [F.expr(f"sum({name}) AS {name}") for name in SUMMARY_MEASURES]
    depth = F.expr("int(3 - bit_count(grouping_id())) AS depth")
    # Pre-aggregate by month, because rollup replicates its input once per grouping set.
    monthly_df = (
        summary.withColumn("period", month_key("appt_date"))
        .groupBy(*rollup_keys)
        .agg(*sum_exprs)
    )
    return (
        monthly_df.rollup(*rollup_keys)
        .agg(depth, *sum_exprs)
        .selectExpr("depth", *rollup_keys, *SUMMARY_MEASURES)
    )
