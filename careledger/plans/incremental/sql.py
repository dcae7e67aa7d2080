"""The refreshed table in plain DuckDB SQL: a snapshot of each month as of its last write."""

from careledger.functions.sql import month


def _snapshot_as_of(run_date: str) -> str:
    return f"""
    SELECT DISTINCT {month("issued_at")} AS period, * FROM pharmacy_issues
    WHERE recorded_at <= TIMESTAMP '{run_date} 08:00:00'
    QUALIFY revision = max(revision) OVER (PARTITION BY issue_id)"""


REFRESHED_ISSUES = f"""
SELECT * FROM ({_snapshot_as_of("2026-02-20")}) WHERE period NOT IN ('202602', '202603')
UNION ALL SELECT * FROM ({_snapshot_as_of("2026-03-10")}) WHERE period = '202602'
UNION ALL SELECT * FROM ({_snapshot_as_of("2026-04-01")}) WHERE period = '202603'"""
