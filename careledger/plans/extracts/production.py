"""The monthly production report, used as the production job's default transform."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.functions.calendar import month_key

_GROUP_KEYS = ("period", "site", "payer", "procedure_code")
_SERVICE_COLUMNS = (
    "recorded_at",
    "served_at",
    "site",
    "payer",
    "procedure_code",
    "patient_id",
    "invoice_no",
    "quantity",
    "amount",
)


def production_report(lines: DataFrame) -> DataFrame:
    """Aggregate services, patients, diagnoses and amounts by month, site, payer and procedure.

    The source repeats each billed service once per diagnosis, so summing raw rows would overcount
    amounts. Rows are deduplicated by ``line_id``, keeping the latest recorded values and a count of
    distinct diagnoses. Reversals reduce the quantity and amount totals.
    """
    per_diagnosis_df = (
        lines.filter("served_at IS NOT NULL")
        .groupBy("line_id", "diagnosis_code")
        .agg(F.max(F.struct(*_SERVICE_COLUMNS)).alias("service"))
    )
    services_df = (
        per_diagnosis_df.groupBy("line_id")
        .agg(
            F.max("service").alias("service"),
            F.expr("count_if(diagnosis_code <> '') AS diagnoses"),
        )
        .select("service.*", "diagnoses")
    )
    measures = [
        "count(*) AS services",
        "count_if(quantity < 0 OR amount < 0) AS reversals",
        "count(DISTINCT nullif(patient_id, '')) AS patients",
        "sum(diagnoses) AS diagnoses",
        "count_if(diagnoses = 0) AS undiagnosed_services",
        "coalesce(sum(quantity), 0) AS quantity",
        "CAST(coalesce(sum(amount), 0) AS decimal(28,2)) AS amount",
        """CAST(coalesce(sum(if(invoice_no <> '', NULL, amount)), 0) AS decimal(28,2))
           AS uninvoiced_amount""",
    ]
    by_month = services_df.withColumn("period", month_key("served_at")).groupBy(
        *_GROUP_KEYS
    )
    return by_month.agg(*map(F.expr, measures))


def production_step(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Wrap :func:`production_report` as a transform that takes and returns tables keyed by name."""
    return {"production": production_report(tables["production"])}
