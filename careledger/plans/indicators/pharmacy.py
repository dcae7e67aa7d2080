"""Pharmacy inventory indicators: days of stock cover and expiry risk."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.functions.expressions import sum_or_zero
from careledger.operators.columns import union_by_name, drop_null_keys
from careledger.operators.joins import skew_left_join
from careledger.operators.sequences import (
    preceding_max,
    preceding_sum,
    last_per_key,
    look_back,
)
from careledger.sources.extracts import is_in_date_range

_STORE_DRUG_KEYS = ("store_id", "drug_code")


def _get_issued_quantities(
    issues: DataFrame, first_day: dt.date, last_day: dt.date
) -> DataFrame:
    """Return store, drug and ``consumed`` quantity for each issue's latest revision, if in range."""
    revisions = issues.select(
        "issue_id", "revision", *_STORE_DRUG_KEYS, "issued_at", "quantity"
    )
    return (
        last_per_key(revisions, ["issue_id"], "revision")
        .filter(is_in_date_range(issues, "issued_at", first_day, last_day))
        .select(*_STORE_DRUG_KEYS, F.col("quantity").alias("consumed"))
    )


def compute_stock_cover(
    issues: DataFrame, stock: DataFrame, first_day: dt.date, last_day: dt.date
) -> DataFrame:
    """Compute days of stock cover per store and drug from the consumption rate in the date range.

    Only the latest revision of each issue counts, and returns are subtracted. Lots that expire on or
    before ``last_day`` are not usable. Cover is null unless net consumption is positive.
    """
    consumed = _get_issued_quantities(issues, first_day, last_day)
    num_days = (last_day - first_day).days + 1
    is_expired = F.col("expires_on") <= last_day
    on_hand = F.col("on_hand")
    lots = stock.select(
        *_STORE_DRUG_KEYS,
        F.when(is_expired, 0).otherwise(on_hand).alias("usable_stock"),
        F.when(is_expired, on_hand).alias("expired_stock"),
    )
    totals = [
        sum_or_zero(name).alias(name)
        for name in ("consumed", "usable_stock", "expired_stock")
    ]
    days_of_cover = F.expr(
        f"if(consumed > 0, usable_stock * {num_days} / consumed, NULL)"
    )
    per_drug = (
        drop_null_keys(union_by_name(consumed, lots), _STORE_DRUG_KEYS)
        .groupBy(*_STORE_DRUG_KEYS)
        .agg(*totals)
    )
    return per_drug.withColumn("days_of_cover", days_of_cover)


def compute_expiry_risk(
    issues: DataFrame, stock: DataFrame, first_day: dt.date, last_day: dt.date
) -> DataFrame:
    """Project the units and value of each in-stock lot that will expire unused, as of ``last_day``.

    Demand continues at the consumption rate in the date range and is met first-expired, first-out
    (FEFO). Cumulative waste up to a lot is then the maximum surplus of stock over demand at any
    expiry date so far, so two running aggregates replace iterating over the lots.
    """
    issued = _get_issued_quantities(issues, first_day, last_day)
    consumption = issued.groupBy(*_STORE_DRUG_KEYS).agg(F.sum("consumed").alias("used"))
    columns = ["lot_id", *_STORE_DRUG_KEYS, "expires_on", "on_hand"]
    lots = stock.filter("on_hand > 0").select(*columns, "unit_cost")
    fefo_order = [F.isnull("expires_on"), "expires_on", "lot_id"]
    with_prior_stock = look_back(
        skew_left_join(lots, consumption, _STORE_DRUG_KEYS, row_id=["lot_id"]),
        _STORE_DRUG_KEYS,
        fefo_order,
        ahead=preceding_sum("on_hand"),
    )
    days_to_expiry = f"greatest(datediff(expires_on, DATE '{last_day}'), 0)"
    demand = (
        f"greatest(used, 0) * {days_to_expiry} DIV {(last_day - first_day).days + 1}"
    )
    with_surplus = with_prior_stock.withColumn(
        "surplus", F.expr(f"ahead + on_hand - {demand}")
    )
    expiring_units = (
        "if(expires_on IS NULL, 0, greatest(surplus - greatest(lost_before, 0), 0))"
    )
    return look_back(
        with_surplus, _STORE_DRUG_KEYS, fefo_order, lost_before=preceding_max("surplus")
    ).selectExpr(
        *columns,
        f"int({expiring_units}) AS expiring_units",
        "CAST(expiring_units * unit_cost AS decimal(28,2)) AS expiring_value",
    )
