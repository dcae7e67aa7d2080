"""Reference implementations of the appointment reports in DuckDB SQL.

These queries are deliberately simple: they join first, label with a single window, and build the
summary from separate aggregations. They share none of the Spark jobs' optimisations.
"""

from careledger import layouts
from careledger.functions.sql import nullify_blanks, day, key, minutes, month, title

_GROUP_KEYS = "payer, appt_date, service_class, site, service_line"
_SLOT_KEYS = "site, specialty_name, doctor_name, appt_date, appt_time"
HAS_SLOT_KEYS = " AND ".join(f"{name} IS NOT NULL" for name in _SLOT_KEYS.split(", "))
_AGENDA_ENRICHMENT_COLUMNS = """a.assignment_type, a.nationality, a.neighbourhood_code, a.neighbourhood_name,
    a.locality_code, a.locality_name"""
_FILLED_MAPPING = """coalesce(specialty_group, service) AS specialty_group,
    coalesce(service_line, service) AS service_line"""
_IS_MAPPING_INCOMPLETE = (
    "(specialty_group IS NULL OR service_line IS NULL OR service_class IS NULL)"
)
_REBOOKING_LABEL = f"""
    CASE WHEN {HAS_SLOT_KEYS} AND lag(status) OVER slot = 'Cancelada' THEN 'Reprogramada'
         WHEN {HAS_SLOT_KEYS} AND row_number() OVER slot > 1 AND status = 'Cancelada'
         THEN 'No Reprogramada' ELSE status END"""

CLEAN_BOOKINGS = f"""
SELECT * REPLACE ({title("status")} AS status, {title("visit_type")} AS visit_type,
                  {title("affiliation")} AS affiliation)
FROM (SELECT row_ord, {nullify_blanks(layouts.BOOKINGS)} FROM bookings)"""

CLEAN_AGENDA = f"""
SELECT * REPLACE ({title("status")} AS status, {title("assignment_type")} AS assignment_type)
FROM (SELECT row_ord, {nullify_blanks(layouts.AGENDA)} FROM agenda)"""

DATED_BOOKINGS = f"""
SELECT *, CAST(appt_date - booked_on AS INT) AS wait_days
FROM (SELECT * REPLACE ({day("booked_on")} AS booked_on, {day("appt_date")} AS appt_date,
                        {day("birth_date")} AS birth_date, {minutes("duration")} AS duration,
                        {day("preferred_date")} AS preferred_date)
      FROM ({CLEAN_BOOKINGS}))"""

BOOKING_WAITS = f"""
SELECT row_ord, booked_on, appt_date, birth_date, preferred_date, duration, wait_days
FROM ({DATED_BOOKINGS})"""

SLOT_WINDOW = (
    f"slot AS (PARTITION BY {_SLOT_KEYS} ORDER BY booking_id NULLS LAST, row_ord)"
)

SLOT_REBOOKINGS = f"""
SELECT row_ord, status, {HAS_SLOT_KEYS} AND row_number() OVER slot > 1 AS repeats_previous,
       {_REBOOKING_LABEL} AS rebooking
FROM ({DATED_BOOKINGS}) WINDOW {SLOT_WINDOW}"""

OPEN_SLOTS = f"""
SELECT procedure_code, specialty_code, specialty_name, admin_unit, site, doctor_id, doctor_name,
       duration, service
FROM ({CLEAN_AGENDA}) WHERE booked_on IS NULL"""

AGENDA_ENRICH = f"""
SELECT b.row_ord, a.row_ord AS agenda_row_ord, b.booking_id, {_AGENDA_ENRICHMENT_COLUMNS}
FROM ({CLEAN_BOOKINGS}) b LEFT JOIN ({CLEAN_AGENDA}) a ON a.booking_id = b.booking_id"""

SERVICE_LOOKUP = f"""
WITH entry AS (
    SELECT {key("service")} AS service, row_ord, {nullify_blanks(layouts.SERVICES[1:])} FROM services),
winner AS (SELECT * FROM entry QUALIFY row_ord = min(row_ord) OVER (PARTITION BY service))
SELECT w.*, count(*) AS entries,
       bool_or(e.specialty_group IS DISTINCT FROM w.specialty_group
               OR e.service_line IS DISTINCT FROM w.service_line
               OR e.service_class IS DISTINCT FROM w.service_class) AS conflicting
FROM winner w JOIN entry e ON e.service IS NOT DISTINCT FROM w.service GROUP BY ALL"""


def _service_mapping_sql(source_sql: str) -> str:
    return f"""
    SELECT r.*, s.specialty_group, s.service_line, s.service_class
    FROM (SELECT * REPLACE ({key("service")} AS service) FROM ({source_sql})) r
    LEFT JOIN ({SERVICE_LOOKUP}) s ON s.service IS NOT DISTINCT FROM r.service"""


SERVICE_MAPPING = f"""
SELECT row_ord, service, {_FILLED_MAPPING}, service_class, {_IS_MAPPING_INCOMPLETE} AS incomplete
FROM ({_service_mapping_sql(CLEAN_BOOKINGS)})"""


def _enriched_sql(join_condition: str = "true") -> str:
    source_sql = f"""
    SELECT b.*, {_AGENDA_ENRICHMENT_COLUMNS}, a.row_ord AS agenda_row_ord
    FROM ({CLEAN_BOOKINGS}) b
    LEFT JOIN ({CLEAN_AGENDA}) a ON a.booking_id = b.booking_id AND {join_condition}
    UNION ALL BY NAME
    {OPEN_SLOTS.replace("SELECT", "SELECT row_ord AS agenda_row_ord,", 1)}"""
    return f"SELECT * REPLACE ({minutes('duration')} AS duration) FROM ({_service_mapping_sql(source_sql)})"


def _detail_sql(join_condition: str = "true") -> str:
    return f"""
    SELECT *, CAST(appt_date - booked_on AS INT) AS wait_days, {_REBOOKING_LABEL} AS rebooking
    FROM (SELECT * REPLACE ({_FILLED_MAPPING}, {day("booked_on")} AS booked_on,
                            {day("appt_date")} AS appt_date, {day("birth_date")} AS birth_date)
          FROM ({_enriched_sql(join_condition)}))
    WINDOW slot AS (PARTITION BY {_SLOT_KEYS} ORDER BY booking_id NULLS LAST, row_ord, agenda_row_ord)"""


APPOINTMENT_DETAIL = (
    f"SELECT * EXCLUDE (row_ord, agenda_row_ord) FROM ({_detail_sql()})"
)

UNMAPPED_SERVICES = f"""
SELECT * EXCLUDE (row_ord, agenda_row_ord) FROM ({_enriched_sql()}) WHERE {_IS_MAPPING_INCOMPLETE}"""

VISIT_TYPE_ERRORS = f"""
SELECT * EXCLUDE (row_ord, agenda_row_ord) REPLACE ({_FILLED_MAPPING}) FROM ({_enriched_sql()})
WHERE visit_type = 'Remision' OR (visit_type IS NULL AND patient_id IS NOT NULL)"""


def _category_counts_sql(source: str, category: str, **values: str) -> str:
    count_exprs = [
        f"count(*) FILTER ({category} = '{value}') AS {name}"
        for name, value in values.items()
    ]
    return f"""SELECT {_GROUP_KEYS}, {", ".join(count_exprs)} FROM {source}
               WHERE {category} IS NOT NULL GROUP BY {_GROUP_KEYS}"""


def _group_ctes(join_condition: str = "true") -> str:
    statuses = {
        "attended": "Atendida",
        "cancelled": "Cancelada",
        "not_seen": "Inatencion",
        "no_show": "Incumplida",
    }
    labels = {**statuses, "not_rebooked": "No Reprogramada", "rebooked": "Reprogramada"}
    visit_types = {"first": "Primer Vez", "followup": "Control", "referral": "Remision"}
    affiliations = {
        "aff_linked": "Vinculado",
        "aff_subsidised": "Subsidiado",
        "aff_contributory": "Contributivo",
        "aff_other": "Otro",
    }
    wait_exprs = ", ".join(
        f"coalesce(sum(wait_days) FILTER (visit_type = '{value}'), 0)::BIGINT AS wait_{name}"
        for name, value in visit_types.items()
    )
    return f"""
    WITH keyed AS MATERIALIZED (
        SELECT * FROM ({_detail_sql(join_condition)})
        WHERE {" AND ".join(f"{name} IS NOT NULL" for name in _GROUP_KEYS.split(", "))}),
    seen AS (SELECT * FROM keyed WHERE status = 'Atendida'),
    totals AS (SELECT {_GROUP_KEYS}, count(*) AS assigned, count(rebooking) AS labelled
               FROM keyed GROUP BY {_GROUP_KEYS}),
    statuses AS ({_category_counts_sql("keyed", "status", **statuses)}),
    labels AS ({_category_counts_sql("keyed", "rebooking", **labels)}),
    seen_visits AS (
        {_category_counts_sql("seen", "visit_type", **{f"attended_{n}": v for n, v in visit_types.items()})}),
    affiliations AS ({_category_counts_sql("seen", "affiliation", **affiliations)}),
    assignments AS (
        {_category_counts_sql("seen", "assignment_type", attended_extra="Extra", attended_normal="Normal")}),
    booked AS ({_category_counts_sql("keyed", "visit_type", **{f"booked_{n}": v for n, v in visit_types.items()})}),
    waits AS (SELECT {_GROUP_KEYS}, {wait_exprs} FROM keyed WHERE visit_type IS NOT NULL GROUP BY {_GROUP_KEYS})"""


def _build_join_clause(*tables: str) -> str:
    return "totals " + " ".join(
        f"LEFT JOIN {table} USING ({_GROUP_KEYS})" for table in tables
    )


def build_summary_sql(join_condition: str = "true", missing: str = "NULL") -> str:
    """Build the summary query with an extra join condition on bookings ``b`` and agenda ``a``."""
    measures = (
        """rebooked statuses.cancelled statuses.not_seen statuses.no_show attended_first
        attended_followup aff_linked aff_subsidised aff_contributory aff_other booked_first
        wait_first booked_followup wait_followup""".split()
    )
    deductions = ["rebooked", "not_rebooked", "attended_extra", "statuses.not_seen"]
    tables = "statuses labels seen_visits affiliations assignments booked waits".split()
    return f"""{_group_ctes(join_condition)}
    SELECT {_GROUP_KEYS}, assigned AS scheduled,
           assigned - {" - ".join(f"coalesce({name}, {missing})" for name in deductions)} AS effective,
           assigned,
           {", ".join(f"coalesce({m}, {missing}) AS {m.split('.')[-1]}" for m in measures)}
    FROM {_build_join_clause(*tables)}"""


APPOINTMENT_SUMMARY = build_summary_sql()

SUMMARY_ZERO_FILLED = build_summary_sql(missing="0")

STATUS_COUNTS = f"{_group_ctes()} SELECT * FROM statuses"

REBOOKING_COUNTS = f"""{_group_ctes()}
SELECT labels.*,
       labelled - attended - cancelled - not_seen - no_show - not_rebooked - rebooked AS other_label
FROM labels JOIN totals USING ({_GROUP_KEYS})"""

ATTENDED_BREAKDOWN = f"""{_group_ctes()}
SELECT * EXCLUDE (labelled, cancelled, not_seen, no_show)
         REPLACE (coalesce(attended, 0) AS attended)
FROM {_build_join_clause("statuses", "seen_visits", "affiliations", "assignments")}"""

_MEAN_WAITS = """
    CASE WHEN booked_first = 0 THEN 0 ELSE wait_first / booked_first END AS mean_wait_first,
    CASE WHEN booked_followup = 0 THEN 0 ELSE wait_followup / booked_followup END
        AS mean_wait_followup"""

MEAN_WAIT_BY_VISIT_TYPE = f"""{_group_ctes()}
SELECT * EXCLUDE (assigned, labelled), {_MEAN_WAITS} FROM {_build_join_clause("booked", "waits")}"""

STATUS_CROSSTAB = f"""{_group_ctes()},
categories AS (
    SELECT list_distinct(list(status) || ['Atendida', 'Cancelada', 'Inatencion', 'Incumplida'])
    FROM keyed),
grid AS (SELECT {_GROUP_KEYS}, unnest((SELECT * FROM categories)) AS status FROM statuses)
SELECT grid.*, count(keyed.row_ord) AS appointments
FROM grid LEFT JOIN keyed USING ({_GROUP_KEYS}, status) GROUP BY ALL"""

SUMMARY_EXTENDED = f"""
SELECT *, assigned / 3 AS reported_hours, {_MEAN_WAITS},
       if(booked_first + booked_followup = assigned, 'Ok', 'Error') AS visit_check,
       if(aff_linked + aff_subsidised + aff_contributory + aff_other
          = attended_first + attended_followup, 'Ok', 'Error') AS affiliation_check
FROM ({APPOINTMENT_SUMMARY})"""

SUMMARY_CHECKS = f"""
SELECT {_GROUP_KEYS}, assigned, reported_hours, visit_check, affiliation_check
FROM ({SUMMARY_EXTENDED})"""

BUSIEST_PAYER_SUMMARY = f"""
WITH busiest AS (
    SELECT payer FROM main.bookings WHERE payer <> ''
    GROUP BY payer ORDER BY count(*) DESC, payer LIMIT 1),
bookings AS (SELECT * FROM main.bookings WHERE payer = (SELECT payer FROM busiest)),
agenda AS (SELECT * FROM main.agenda WHERE payer = (SELECT payer FROM busiest))
SELECT * FROM ({APPOINTMENT_SUMMARY})"""

SUMMARY_MONTHLY_ROLLUP = f"""
SELECT CAST(3 - grouping(period) - grouping(site) - grouping(service_line) AS INT) AS depth,
       period, site, service_line,
       CAST(sum(COLUMNS(* EXCLUDE (period, {_GROUP_KEYS}))) AS BIGINT)
FROM (SELECT {month("appt_date")} AS period, * FROM ({SUMMARY_ZERO_FILLED}))
GROUP BY ROLLUP (period, site, service_line) HAVING count(*) > 0"""

SUMMARY_IN_KEY_ORDER = f"""
SELECT row_number() OVER (ORDER BY {_GROUP_KEYS}) AS position,
       * REPLACE (nullif(service_line, '') AS service_line)
FROM ({APPOINTMENT_SUMMARY})"""

DETAIL_IN_MONTHLY_WORKBOOKS = f"""
SELECT 'detail_' || coalesce({month("d.appt_date")}, 'undated') AS workbook,
       row_number() OVER (PARTITION BY {month("d.appt_date")}
                          ORDER BY site, specialty_name, doctor_name, d.appt_date, appt_time,
                                   booking_id, row_ord, agenda_row_ord) AS position,
       * EXCLUDE (row_ord, agenda_row_ord)
         REPLACE (strftime(booked_on, '%d/%m/%Y') AS booked_on,
                  strftime(appt_date, '%d/%m/%Y') AS appt_date,
                  strftime(birth_date, '%d/%m/%Y') AS birth_date, {nullify_blanks(layouts.SERVICES)})
FROM ({_detail_sql()}) d"""

CATEGORY_SPELLINGS = f"""
WITH spelling AS (
    SELECT 'bookings' AS report, column_name, raw_value
    FROM bookings UNPIVOT (raw_value FOR column_name IN (status, visit_type, affiliation))
    UNION ALL
    SELECT 'agenda', column_name, raw_value
    FROM agenda UNPIVOT (raw_value FOR column_name IN (status, visit_type, assignment_type)))
SELECT *, CASE column_name
    WHEN 'status' THEN clean_value IN ('Atendida', 'Cancelada', 'Inatencion', 'Incumplida')
    WHEN 'visit_type' THEN clean_value IN ('Primer Vez', 'Control', 'Remision')
    WHEN 'affiliation' THEN clean_value IN ('Contributivo', 'Otro', 'Subsidiado', 'Vinculado')
    ELSE clean_value IN ('Extra', 'Normal') END AS known, count(*) AS row_count
FROM (SELECT *, {title("raw_value")} AS clean_value FROM spelling WHERE raw_value <> '')
GROUP BY ALL"""

INVALID_VALUES = f"""
SELECT report, row_ord, column_name, raw_value
FROM (SELECT 'bookings' AS report, * FROM bookings
      UNION ALL BY NAME SELECT 'agenda' AS report, * FROM agenda)
UNPIVOT (raw_value FOR column_name IN (booked_on, appt_date, birth_date, preferred_date, duration))
WHERE raw_value <> '' AND CASE WHEN column_name = 'duration' THEN {minutes("raw_value")} IS NULL
                               ELSE {day("raw_value")} IS NULL END"""

BOOKING_AGENDA_RECONCILIATION = f"""
WITH b AS (SELECT booking_id, count(*) AS n, min({day("appt_date")}) AS d, min(status) AS status
           FROM ({CLEAN_BOOKINGS}) WHERE booking_id IS NOT NULL GROUP BY booking_id),
     a AS (SELECT booking_id, count(*) AS n, min({day("appt_date")}) AS d, min(status) AS status
           FROM ({CLEAN_AGENDA}) WHERE booking_id IS NOT NULL GROUP BY booking_id)
SELECT booking_id, coalesce(b.n, 0) AS booking_rows, coalesce(a.n, 0) AS agenda_rows,
       CASE WHEN a.n IS NULL THEN 'missing_in_agenda'
            WHEN b.n IS NULL THEN 'missing_in_bookings'
            WHEN a.n > 1 OR b.n > 1 THEN 'repeated'
            WHEN a.d IS DISTINCT FROM b.d THEN 'date_differs'
            WHEN a.status IS DISTINCT FROM b.status THEN 'status_differs' END AS issue
FROM b FULL JOIN a USING (booking_id) WHERE issue IS NOT NULL"""

# DuckDB's `levenshtein` counts bytes, so each pair is first re-encoded with one byte per character.
UNMAPPED_SERVICE_WORKLIST = f"""
WITH known AS (SELECT coalesce(list(service), []) AS words
               FROM ({SERVICE_LOOKUP}) WHERE service IS NOT NULL),
worklist AS MATERIALIZED (
    SELECT service,
           if(list_contains((SELECT words FROM known), service), 'incomplete', 'absent') AS reason,
           count(*) AS row_count, count(*) FILTER (service_class IS NULL) AS unclassified_rows
    FROM ({UNMAPPED_SERVICES}) WHERE service IS NOT NULL GROUP BY service),
pairs AS (
    SELECT *, list_distinct(string_split(service || word, '')) AS letters
    FROM (SELECT service, unnest((SELECT words FROM known)) AS word
          FROM worklist WHERE reason = 'absent')),
nearest AS (
    SELECT service, word AS nearest_service, CAST(levenshtein(
        array_to_string([chr(CAST(list_position(letters, c) AS INT))
                         FOR c IN string_split(service, '') IF c <> ''], ''),
        array_to_string([chr(CAST(list_position(letters, c) AS INT))
                         FOR c IN string_split(word, '') IF c <> ''], '')) AS INT) AS distance
    FROM pairs QUALIFY row_number() OVER (PARTITION BY service ORDER BY distance, word) = 1)
SELECT * FROM worklist LEFT JOIN nearest USING (service)"""

REPORT_SIZES = f"""
SELECT 'detail' AS report, count(*) AS row_count, 48 AS column_count FROM ({APPOINTMENT_DETAIL})
UNION ALL SELECT 'open_slots', count(*), 9 FROM ({OPEN_SLOTS})
UNION ALL SELECT 'unmapped', count(*), 46 FROM ({UNMAPPED_SERVICES})
UNION ALL SELECT 'visit_type_errors', count(*), 46 FROM ({VISIT_TYPE_ERRORS})
UNION ALL SELECT 'summary', count(*), 22 FROM ({APPOINTMENT_SUMMARY})"""
