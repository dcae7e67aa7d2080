"""The hospital's financial obligations per contract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_obligation_totals(obligations: DataFrame) -> DataFrame:
    """Aggregate obligations, commitments and amounts per contract and fiscal year.

    Rows are deduplicated on obligation, commitment and amount, so every part of an obligation split
    across commitments is summed, even if the amounts are equal. Reversals are negative amounts.
    Null keys form their own groups.
    """
    keys = ["contract_no", "fiscal_year"]
    deduplicated = obligations.groupBy(
        *keys, "obligation_id", "commitment_id", "amount"
    ).agg(F.min("contractor").alias("contractor"))
    per_obligation = deduplicated.groupBy(*keys, "obligation_id").agg(
        F.min("contractor").alias("contractor"),
        F.expr("min(commitment_id) < max(commitment_id) AS is_split"),
        F.expr("sum(greatest(amount, 0)) AS gross"),
        F.expr("sum(least(amount, 0)) AS reversed"),
    )
    commitments = obligations.select(*keys, "commitment_id").distinct()
    measures = [
        "min(contractor) AS contractor",
        "count(obligation_id) AS obligations",
        "count(commitment_id) AS commitments",
        "count_if(is_split) AS split_obligations",
        "CAST(sum(gross) AS decimal(28,2)) AS gross_amount",
        "CAST(sum(reversed) AS decimal(28,2)) AS reversed_amount",
        "CAST(sum(gross + reversed) AS decimal(28,2)) AS net_amount",
    ]
    combined = per_obligation.unionByName(commitments, allowMissingColumns=True)
    return combined.groupBy(*keys).agg(*map(F.expr, measures))
