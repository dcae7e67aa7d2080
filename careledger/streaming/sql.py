"""DuckDB reference SQL for the final tables of streams that have no batch counterpart."""

from careledger.functions.sql import truncate_columns, month
from careledger.plans.appointments.sql import CLEAN_BOOKINGS, SERVICE_MAPPING

BOOKING_EXCEPTIONS = f"""
WITH audited AS (
    SELECT row_ord, booking_id, site, m.service, visit_type, patient_id, incomplete
    FROM ({CLEAN_BOOKINGS}) JOIN ({SERVICE_MAPPING}) m USING (row_ord))
SELECT row_ord, 'unmapped' AS audit, booking_id, site, service, visit_type FROM audited
WHERE incomplete
UNION ALL
SELECT row_ord, 'visit_type', booking_id, site, service, visit_type FROM audited
WHERE visit_type = 'Remision' OR (visit_type IS NULL AND patient_id IS NOT NULL)"""

CONSULTS_BY_PERIOD = f"""
SELECT {month("requested_at")} AS period, * {truncate_columns("site", "specialty_name", "reason", "reply")}
FROM inpatient_consults WHERE requested_at IS NOT NULL"""

DAILY_RECORD_USAGE = """
SELECT CAST(written_at AS DATE) AS usage_date, site, record_kind,
       count(DISTINCT entry_id) AS entries, count(DISTINCT doctor_id) AS doctors,
       count(DISTINCT entry_id) FILTER (recorded_at > CAST(written_at AS DATE) + 1 + TIME '07:30')
           AS late_entries
FROM record_usage WHERE written_at IS NOT NULL GROUP BY usage_date, site, record_kind"""
