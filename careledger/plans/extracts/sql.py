"""The extracts in plain DuckDB SQL, over the default date range.

Nightly extracts enumerate the run dates, keep each dataset's latest run, and join it to the source.
"""

from careledger.functions.sql import truncate_columns, day, month
from careledger.plans.appointments.sql import build_summary_sql

_RUN_DATES = (
    "SELECT DATE '2025-12-02' + CAST(n AS INT) AS run_date FROM range(121) AS nights(n)"
)
_LOCAL_DAY = "CAST(recorded_at - INTERVAL 5 HOUR AS DATE)"


def _date_key(date_expr: str) -> str:
    return f"strftime({date_expr}, '%Y%m%d')"


def _first_of_month(date_expr: str) -> str:
    return f"CAST(date_trunc('month', {date_expr}) AS DATE)"


def _last_monthly_runs(job_name: str, utc_time: str, look_back: int = 1) -> str:
    return f"""
    SELECT '{job_name}_' || {_date_key("first_day")} || '_' || {_date_key("final_day")} AS dataset,
           first_day, final_day, max(run_date) + TIME '{utc_time}' AS instant
    FROM (SELECT run_date, {_first_of_month(f"run_date - {look_back}")} AS first_day,
                 last_day(run_date - 1) AS final_day FROM ({_RUN_DATES}))
    GROUP BY first_day, final_day"""


def _visible_in_window_condition(date_column: str) -> str:
    return f"s.recorded_at <= instant AND CAST(s.{date_column} AS DATE) BETWEEN first_day AND final_day"


CONSULTS_BY_MONTH = f"""
SELECT dataset, s.* {truncate_columns("site", "specialty_name", "reason", "reply")}
FROM ({_last_monthly_runs("consults", "06:10")})
JOIN inpatient_consults s ON {_visible_in_window_condition("requested_at")}"""

_TRUNCATE_STAY_TEXT = truncate_columns(
    "patient_id", "site", "ward", "payer", "diagnosis_code", "summary_note"
)

DISCHARGES_BY_MONTH = f"""
SELECT dataset, s.* {_TRUNCATE_STAY_TEXT}
FROM ({_last_monthly_runs("discharges", "06:10")})
JOIN discharges s ON {_visible_in_window_condition("discharged_at")}"""

READMISSIONS_BY_WINDOW = f"""
SELECT * {_TRUNCATE_STAY_TEXT} FROM (
    SELECT dataset, s.*, p.stay_id AS previous_stay_id
    FROM ({_last_monthly_runs("readmissions", "06:10", look_back=15)})
    JOIN discharges s ON {_visible_in_window_condition("admitted_at")}
    JOIN discharges p ON p.patient_id = s.patient_id AND p.recorded_at <= instant
     AND p.admitted_at < s.admitted_at
     AND p.discharged_at BETWEEN s.admitted_at - INTERVAL 360 HOUR AND s.admitted_at
    QUALIFY row_number() OVER (PARTITION BY dataset, s.stay_id
                               ORDER BY p.discharged_at DESC, p.stay_id DESC) = 1)"""

PRODUCTION_BY_MONTH = f"""
SELECT 'production_' || {month("first_day")} AS dataset, s.*
FROM ({_last_monthly_runs("production", "07:00")})
JOIN production_lines s ON {_visible_in_window_condition("served_at")}"""

CONSUMPTION_BY_MONTH = f"""
SELECT dataset, s.* {truncate_columns("drug_code", "patient_id", "directions")}
FROM ({_last_monthly_runs("consumption", "08:00")})
JOIN pharmacy_issues s ON s.recorded_at <= instant
QUALIFY row_number() OVER (PARTITION BY dataset, issue_id ORDER BY revision DESC) = 1
    AND {_visible_in_window_condition("issued_at")}"""

RECORD_USAGE_BY_DAY = f"""
SELECT 'usage_' || s.record_kind || '_' || {_date_key("written_at")} || '_' || {_date_key("written_at")}
           AS dataset,
       s.* {truncate_columns("form_code", "doctor_id", "site", "patient_id", "remark")}
FROM ({_RUN_DATES}) JOIN record_usage s
  ON CAST(written_at AS DATE) = run_date - 1 AND recorded_at <= run_date + TIME '07:30'
WHERE record_kind IN ('history', 'register')"""

_SAME_DAY = f"{day('a.appt_date')} = {day('b.appt_date')}"

SUMMARY_BY_NIGHT = f"""
SELECT 'summary_' || {_date_key("appt_date")} || '_' || {_date_key("appt_date")} AS dataset, *
FROM ({build_summary_sql(_SAME_DAY)}) WHERE appt_date + 1 IN ({_RUN_DATES})"""

INVENTORY = "SELECT 'inventory' AS dataset, * FROM pharmacy_stock"

OBLIGATIONS_OF_YEAR = """
SELECT 'obligations_2026' AS dataset, * FROM obligations WHERE fiscal_year = 2026"""

PRODUCTION_IN_WINDOW = """
SELECT * FROM production_lines
WHERE CAST(served_at AS DATE) BETWEEN DATE '2026-02-01' AND DATE '2026-03-31'"""

CONSULTS_FROM_CSV = """
SELECT * REPLACE (nullif(site, '') AS site, nullif(specialty_name, '') AS specialty_name,
                  nullif(reason, '') AS reason, nullif(reply, '') AS reply)
FROM inpatient_consults"""

PRODUCTION_REPORT = f"""
SELECT {month("served_at")} AS period, site, payer, procedure_code, count(*) AS services,
       count(*) FILTER (quantity < 0 OR amount < 0) AS reversals,
       count(DISTINCT nullif(patient_id, '')) AS patients,
       CAST(sum(coded) AS BIGINT) AS diagnoses, count(*) FILTER (coded = 0) AS undiagnosed_services,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount,
       CAST(coalesce(sum(amount) FILTER (coalesce(invoice_no, '') = ''), 0) AS DECIMAL(28,2))
           AS uninvoiced_amount
FROM (SELECT *, count(DISTINCT nullif(diagnosis_code, '')) OVER (PARTITION BY line_id) AS coded
      FROM production_lines WHERE served_at IS NOT NULL
      QUALIFY row_number() OVER (
          PARTITION BY line_id
          ORDER BY recorded_at DESC, served_at DESC, site DESC, payer DESC, procedure_code DESC,
                   patient_id DESC, invoice_no DESC, quantity DESC, amount DESC) = 1)
GROUP BY period, site, payer, procedure_code"""

BACKFILL_PLAN = f"""
WITH runs AS (
    SELECT *, unnest((SELECT list(run_date) FROM ({_RUN_DATES}))) AS run_date,
           CASE WHEN grain = 'snapshot' THEN 'snapshot' WHEN fixed_year IS NOT NULL THEN 'year'
                WHEN start_day IS NULL OR end_day IS NULL OR add_day IS NULL THEN 'unset'
                WHEN monthly THEN 'months' ELSE 'days' END AS rule
    FROM extract_jobs),
bounded AS (
    SELECT *,
           CASE rule WHEN 'year' THEN make_date(fixed_year, 1, 1)
                     WHEN 'months' THEN {_first_of_month("run_date + start_day")}
                     WHEN 'days' THEN run_date + start_day END AS window_start,
           CASE rule WHEN 'year' THEN make_date(fixed_year, 12, 31)
                     WHEN 'months' THEN last_day(run_date + end_day)
                     WHEN 'days' THEN run_date + end_day END AS window_end
    FROM runs)
SELECT job_id, run_date, window_start, window_end,
       window_end + if(rule = 'days', add_day, 1) AS window_upper,
       CASE WHEN rule = 'snapshot' THEN name
            WHEN rule = 'year' OR grain = 'year' THEN name || '_' || strftime(window_start, '%Y')
            WHEN grain = 'month' THEN name || '_' || {month("window_start")}
            ELSE name || '_' || {_date_key("window_start")} || '_' || {_date_key("window_end")} END AS dataset
FROM bounded"""

_EVENTS = """
SELECT 'inpatient_consults' AS source, CAST(requested_at AS DATE) AS dated, recorded_at
FROM inpatient_consults
UNION ALL SELECT 'discharges', CAST(discharged_at AS DATE), recorded_at FROM discharges
UNION ALL SELECT 'production_lines', CAST(served_at AS DATE), recorded_at FROM production_lines
UNION ALL SELECT 'record_usage', CAST(written_at AS DATE), recorded_at FROM record_usage
UNION ALL SELECT 'pharmacy_issues', CAST(issued_at AS DATE), recorded_at FROM pharmacy_issues"""
_RECORDED_SOURCES = """
    'inpatient_consults', 'discharges', 'production_lines', 'record_usage', 'pharmacy_issues'"""

NIGHTLY_EXTRACT_VOLUMES = f"""
SELECT job_id, run_date, count(*) FILTER (recorded_at < run_date + TIME '05:00') AS seen_rows,
       count(*) FILTER (recorded_at >= run_date + TIME '05:00') AS later_rows
FROM ({BACKFILL_PLAN}) JOIN extract_jobs j USING (job_id)
LEFT JOIN ({_EVENTS}) e ON e.source = j.source AND dated BETWEEN window_start AND window_end
WHERE window_start IS NOT NULL AND j.source IN ({_RECORDED_SOURCES})
GROUP BY job_id, run_date"""

LATE_ROWS_MISSED = f"""
SELECT source, {month("dated")} AS period, count(*) AS row_count,
       count(*) FILTER (lateness >= 1) AS missed_by_1,
       count(*) FILTER (lateness >= 15) AS missed_by_15,
       CAST(max(lateness) AS INT) AS max_lateness
FROM (SELECT *, {_LOCAL_DAY} - last_day(dated) AS lateness FROM ({_EVENTS}) WHERE dated IS NOT NULL)
GROUP BY source, period"""

NIGHTLY_RUN_LOG = f"""
WITH source_rows AS (
    SELECT source, dated FROM ({_EVENTS})
    UNION ALL SELECT 'bookings', {day("appt_date")} FROM bookings
    UNION ALL SELECT 'agenda', {day("appt_date")} FROM agenda
    UNION ALL SELECT 'pharmacy_stock', NULL FROM pharmacy_stock
    UNION ALL SELECT 'obligations', make_date(fiscal_year, 1, 1) FROM obligations),
jobs AS (
    SELECT *, CASE WHEN dataset IS NULL THEN 'invalid'
                   WHEN source IN ({_RECORDED_SOURCES},
                                   'bookings', 'agenda', 'pharmacy_stock', 'obligations')
                   THEN 'published' ELSE 'unknown_source' END AS status
    FROM ({BACKFILL_PLAN}) JOIN extract_jobs USING (job_id) WHERE run_date = DATE '2026-03-10')
SELECT job_id, dataset, status, CASE WHEN status = 'published' THEN count(r.source) END AS row_count
FROM jobs LEFT JOIN source_rows r
  ON r.source = jobs.source AND (grain = 'snapshot' OR dated BETWEEN window_start AND window_end)
GROUP BY job_id, dataset, status"""

REPORTING_CALENDAR = f"""
SELECT entry_id, {_LOCAL_DAY} AS local_date,
       {_date_key("local_date - 15")} AS start_key, {_date_key("local_date - 1")} AS end_key,
       {_date_key("local_date")} AS upper_key,
       {_date_key(_first_of_month("local_date - 15"))} AS month_start_key,
       {_date_key("last_day(local_date - 1)")} AS month_end_key,
       {_date_key("last_day(local_date - 1) + 1")} AS month_upper_key,
       {month("local_date - 15")} AS year_month_key, strftime(local_date - 15, '%Y') AS year_key,
       CAST(date_sub('day', date_trunc('year', local_date - 15), recorded_at) AS INT) AS year_days
FROM record_usage"""

_TEXT_COLUMNS = {
    "inpatient_consults": "site specialty_name reason reply",
    "discharges": "patient_id site ward payer diagnosis_code summary_note",
    "record_usage": "record_kind form_code doctor_id site patient_id remark",
    "pharmacy_issues": "drug_code patient_id directions",
}

TRUNCATION_LOSSES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(whole) AS filled_values,
           count(*) FILTER (length(whole) > 1000) AS cut_values,
           CAST(coalesce(sum(length(whole[1001:])), 0) AS BIGINT) AS lost_characters,
           CAST(max(length(whole)) AS INT) AS longest_before,
           CAST(max(length({column})) AS INT) AS longest_after
    FROM (SELECT {column} AS whole, * {truncate_columns(column)} FROM {table})"""
    for table, columns in _TEXT_COLUMNS.items()
    for column in columns.split()
)
