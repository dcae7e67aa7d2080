"""Upsert batches into a table holding the latest revision of each drug issue."""

from __future__ import annotations

from pyspark.sql import DataFrame

from careledger.functions.calendar import month_key, key_or_undated
from careledger.operators.joins import prune_to_batch_keys
from careledger.operators.sequences import last_per_key
from careledger.plans.incremental.periods import period_table
from careledger.sinks.tables import StoredTable
from careledger.storage import ScratchSpace


def get_latest_revisions(issues: DataFrame) -> DataFrame:
    """Deduplicate issues, keeping the highest revision regardless of when it was recorded."""
    return last_per_key(issues, ["issue_id"], "revision")


def upsert_issues(batch: DataFrame, target: str) -> StoredTable:
    """Insert new issues and replace stored ones with higher revisions, across all partitions.

    The batch is compared with only two key columns of the table. New rows are appended, and only
    partitions with superseded rows are rewritten. Equal or lower revisions are ignored, so the
    upsert is idempotent and batches may arrive in any order.
    """
    table = period_table(batch.sparkSession, target)
    latest = get_latest_revisions(batch).select(
        key_or_undated(month_key("issued_at")).alias("period"), "*"
    )
    if not table.exists():
        table.append(latest)
        return table
    stored = table.read().selectExpr("issue_id", "revision AS stored_revision")
    joined = latest.join(
        prune_to_batch_keys(stored, batch, "issue_id"), "issue_id", "left"
    )
    with ScratchSpace(batch.sparkSession, "corrections") as scratch:
        upserts = scratch.materialise(
            joined.filter("stored_revision IS NULL OR revision > stored_revision")
        )
        superseded = upserts.filter("stored_revision IS NOT NULL").select("issue_id")
        table.replace_matching(upserts.select(*latest.columns), superseded)
    table.compact()
    return table
