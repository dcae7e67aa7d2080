"""DuckDB SQL equivalents of the exact indicators, using self-joins and recursion where simplest."""

from careledger.functions.sql import day, minutes, month
from careledger.plans.appointments.sql import (
    APPOINTMENT_DETAIL,
    CLEAN_AGENDA,
    DATED_BOOKINGS,
    HAS_SLOT_KEYS,
    SLOT_WINDOW,
)

_PERIOD = f"{month('appt_date')} AS period"

WAIT_INDICATOR_MONTHLY = f"""
SELECT {_PERIOD}, site, specialty_group, visit_type, count(*) AS appointments,
       CAST(sum(wait_days) AS BIGINT) AS total_wait, avg(wait_days) AS mean_wait,
       median(wait_days) AS median_wait, min(wait_days) AS min_wait, max(wait_days) AS max_wait
FROM ({APPOINTMENT_DETAIL})
WHERE visit_type IN ('Primer Vez', 'Control') AND wait_days IS NOT NULL AND site IS NOT NULL
  AND specialty_group IS NOT NULL
GROUP BY ALL"""

WAIT_TREND = f"""
SELECT DISTINCT site, specialty_name, appt_date,
       count(*) OVER today AS appointments, avg(wait_days) OVER today AS mean_wait,
       count(*) OVER recent AS appointments_28d, avg(wait_days) OVER recent AS mean_wait_28d
FROM ({DATED_BOOKINGS})
WHERE visit_type = 'Primer Vez' AND site IS NOT NULL AND specialty_name IS NOT NULL
  AND wait_days IS NOT NULL
WINDOW today AS (PARTITION BY site, specialty_name, appt_date),
       recent AS (PARTITION BY site, specialty_name ORDER BY appt_date
                  RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW)"""

PREFERRED_DATE_DELAY = f"""
SELECT {_PERIOD}, site, specialty_name, count(*) AS appointments,
       count(*) FILTER (appt_date <= preferred_date) AS in_time,
       avg(greatest(appt_date - preferred_date, 0)) AS mean_delay,
       CAST(max(greatest(appt_date - preferred_date, 0)) AS INT) AS max_delay
FROM ({DATED_BOOKINGS})
WHERE site IS NOT NULL AND specialty_name IS NOT NULL AND appt_date - preferred_date IS NOT NULL
GROUP BY ALL"""

SLOT_UTILISATION = f"""
SELECT {month("dated")} AS period, site, doctor_id,
       count(*) FILTER (booked_on IS NULL) AS open_entries,
       count(*) FILTER (booked) AS booked_entries,
       CAST(coalesce(sum(length) FILTER (booked_on IS NULL), 0) AS BIGINT) AS open_minutes,
       CAST(coalesce(sum(length) FILTER (booked), 0) AS BIGINT) AS booked_minutes,
       CAST(coalesce(sum(length) FILTER (booked AND status = 'Atendida'), 0) AS BIGINT)
           AS attended_minutes,
       attended_minutes / nullif(open_minutes + booked_minutes, 0) AS utilisation
FROM (SELECT *, {day("appt_date")} AS dated, {minutes("duration")} AS length,
             booked_on IS NOT NULL AND status IS DISTINCT FROM 'Cancelada' AS booked
      FROM ({CLEAN_AGENDA}))
WHERE dated IS NOT NULL GROUP BY period, site, doctor_id"""

CANCELLED_SLOT_RECOVERY = f"""
SELECT {_PERIOD}, site, specialty_name, count(*) AS cancellations,
       count(next_row) AS rebooked, count(*) FILTER (attended_later) AS recovered,
       recovered / cancellations AS recovery_rate
FROM (SELECT *, lead(row_ord) OVER slot AS next_row,
             bool_or(status = 'Atendida')
                 OVER (slot ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS attended_later
      FROM ({DATED_BOOKINGS}) WHERE {HAS_SLOT_KEYS} WINDOW {SLOT_WINDOW})
WHERE status = 'Cancelada' GROUP BY period, site, specialty_name"""

PATIENT_REBOOKING_EPISODES = f"""
SELECT patient_id, specialty_name, episode_no, count(*) AS attempts,
       min(booked_on) AS first_booked_on,
       min(appt_date) FILTER (status = 'Atendida') AS attended_on,
       CAST(attended_on - first_booked_on AS INT) AS total_wait
FROM (SELECT *, CAST(1 + count(*) FILTER (status = 'Atendida') OVER (
                 PARTITION BY patient_id, specialty_name ORDER BY appt_date, row_ord
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS INT) AS episode_no
      FROM ({DATED_BOOKINGS})
      WHERE patient_id IS NOT NULL AND specialty_name IS NOT NULL AND wait_days IS NOT NULL)
GROUP BY patient_id, specialty_name, episode_no"""

LOCALITY_ACCESS = f"""
SELECT {_PERIOD}, locality_name, nationality, count(*) AS appointments,
       count(DISTINCT patient_id) AS patients, count(*) FILTER (status = 'Atendida') AS attended,
       count(*) FILTER (status = 'Incumplida') AS no_show,
       no_show / nullif(attended + no_show, 0) AS no_show_rate, avg(wait_days) AS mean_wait
FROM ({APPOINTMENT_DETAIL}) WHERE appt_date IS NOT NULL
GROUP BY period, locality_name, nationality"""

_PREVIOUS_STAYS = """
SELECT s.*, p.stay_id AS previous_stay_id
FROM discharges s LEFT JOIN discharges p
  ON p.patient_id = s.patient_id AND p.admitted_at < s.admitted_at
 AND p.discharged_at BETWEEN s.admitted_at - INTERVAL 360 HOUR AND s.admitted_at
QUALIFY row_number() OVER (PARTITION BY s.stay_id
                           ORDER BY p.discharged_at DESC, p.stay_id DESC) = 1"""

READMISSION_CHAINS = f"""
WITH RECURSIVE links AS MATERIALIZED ({_PREVIOUS_STAYS}),
chains AS (
    SELECT stay_id, previous_stay_id, stay_id AS index_stay_id, 0 AS depth
    FROM links WHERE previous_stay_id IS NULL
    UNION ALL
    SELECT l.stay_id, l.previous_stay_id, c.index_stay_id, c.depth + 1
    FROM links l JOIN chains c ON l.previous_stay_id = c.stay_id)
SELECT *, count(*) OVER (PARTITION BY index_stay_id) AS chain_stays FROM chains"""

INPATIENT_MONTHLY = f"""
WITH stays AS (
    SELECT *, {month("discharged_at")} AS period FROM ({_PREVIOUS_STAYS})
    WHERE discharged_at IS NOT NULL),
of_stays AS (
    SELECT period, site, count(*) AS stays,
           avg(epoch_us(discharged_at) - epoch_us(admitted_at))
               FILTER (discharged_at >= admitted_at) / 86400e6 AS mean_stay_days,
           count(previous_stay_id) AS readmissions
    FROM stays GROUP BY period, site),
of_consults AS (
    SELECT period, stays.site, count(*) AS consults,
           avg(epoch_us(answered_at) - epoch_us(requested_at))
               FILTER (answered_at >= requested_at) / 3600e6 AS mean_response_hours
    FROM stays JOIN (SELECT DISTINCT * FROM inpatient_consults) USING (stay_id)
    GROUP BY period, stays.site)
SELECT s.*, coalesce(consults, 0) AS consults, mean_response_hours
FROM of_stays s
LEFT JOIN of_consults c ON c.period = s.period AND c.site IS NOT DISTINCT FROM s.site"""

PHARMACY_STOCK_COVER = """
WITH used AS (
    SELECT store_id, drug_code, sum(quantity) AS quantity
    FROM (SELECT DISTINCT * FROM pharmacy_issues
          QUALIFY revision = max(revision) OVER (PARTITION BY issue_id))
    WHERE CAST(issued_at AS DATE) BETWEEN DATE '2025-12-01' AND DATE '2026-03-31' GROUP BY ALL),
held AS (
    SELECT store_id, drug_code,
           sum(on_hand) FILTER (expires_on IS NULL OR expires_on >= DATE '2026-04-01') AS usable,
           sum(on_hand) FILTER (expires_on < DATE '2026-04-01') AS expired
    FROM pharmacy_stock GROUP BY ALL)
SELECT store_id, drug_code, CAST(coalesce(quantity, 0) AS BIGINT) AS consumed,
       CAST(coalesce(usable, 0) AS BIGINT) AS usable_stock,
       CAST(coalesce(expired, 0) AS BIGINT) AS expired_stock,
       CASE WHEN consumed > 0 THEN usable_stock * 121 / consumed END AS days_of_cover
FROM used FULL JOIN held USING (store_id, drug_code)
WHERE store_id IS NOT NULL AND drug_code IS NOT NULL"""

PHARMACY_EXPIRY_RISK = f"""
WITH RECURSIVE lots AS (
    SELECT s.*, row_number() OVER (PARTITION BY s.store_id, s.drug_code
                                   ORDER BY expires_on NULLS LAST, lot_id) AS turn,
           greatest(coalesce(consumed, 0), 0) * greatest(expires_on - DATE '2026-03-31', 0) // 121
               AS demand
    FROM pharmacy_stock s LEFT JOIN ({PHARMACY_STOCK_COVER}) USING (store_id, drug_code)
    WHERE on_hand > 0),
walk AS (
    SELECT lot_id, store_id, drug_code, turn, least(demand, on_hand) AS supplied,
           least(demand, on_hand) AS total
    FROM lots WHERE turn = 1
    UNION ALL
    SELECT l.lot_id, l.store_id, l.drug_code, l.turn, least(l.demand - w.total, l.on_hand),
           w.total + least(l.demand - w.total, l.on_hand)
    FROM walk w JOIN lots l ON l.turn = w.turn + 1 AND l.store_id IS NOT DISTINCT FROM w.store_id
                           AND l.drug_code IS NOT DISTINCT FROM w.drug_code)
SELECT lot_id, lots.store_id, lots.drug_code, expires_on, on_hand,
       CAST(CASE WHEN expires_on IS NULL THEN 0 ELSE on_hand - supplied END AS INT)
           AS expiring_units,
       CAST(expiring_units * CAST(unit_cost AS DECIMAL(28, 2)) AS DECIMAL(28, 2)) AS expiring_value
FROM lots JOIN walk USING (lot_id)"""

BED_OCCUPANCY_DAILY = """
WITH stays AS (
    SELECT [site, ward] AS place, patient_id, admitted_at,
           coalesce(discharged_at, 'infinity') AS discharged_at
    FROM discharges WHERE admitted_at < coalesce(discharged_at, 'infinity')),
days AS (
    SELECT place, unnest(generate_series(date_trunc('day', min(admitted_at)),
                                         TIMESTAMP '2026-03-31', INTERVAL 1 DAY)) AS midnight
    FROM stays GROUP BY place),
instants AS (
    SELECT place, midnight AS instant FROM days UNION SELECT place, admitted_at FROM stays),
peaks AS (
    SELECT place, date_trunc('day', instant) AS midnight, max(in_bed) AS peak
    FROM (SELECT i.place, instant, count(admitted_at) AS in_bed
          FROM instants i LEFT JOIN stays s
            ON s.place = i.place AND admitted_at <= instant AND instant < discharged_at
          GROUP BY ALL)
    GROUP BY ALL),
flagged AS (
    SELECT *, midnight + INTERVAL 1 DAY AS next,
           admitted_at < next AND discharged_at >= next AS stays_on
    FROM days JOIN peaks USING (place, midnight) JOIN stays USING (place))
SELECT CAST(midnight AS DATE) AS census_date, place[1] AS site, place[2] AS ward,
       count(*) FILTER (admitted_at >= midnight AND admitted_at < next) AS admissions,
       count(*) FILTER (discharged_at >= midnight AND discharged_at < next) AS discharges,
       count(*) FILTER (stays_on) AS in_bed,
       count(DISTINCT patient_id) FILTER (stays_on) AS patients, max(peak) AS peak_in_bed
FROM flagged GROUP BY midnight, place"""

WAITING_LIST_DAILY = f"""
SELECT list_date, site, specialty_name, count(*) AS waiting,
       count(DISTINCT patient_id) AS patients, avg(list_date - booked_on) AS mean_days_waited,
       CAST(max(list_date - booked_on) AS INT) AS max_days_waited
FROM ({DATED_BOOKINGS})
JOIN (SELECT DATE '2025-12-01' + CAST(range AS INT) AS list_date FROM range(121))
  ON booked_on <= list_date AND list_date < appt_date
WHERE status IS DISTINCT FROM 'Cancelada' GROUP BY ALL"""

DISCHARGE_FOLLOWUP = f"""
WITH stays AS (
    SELECT stay_id, nullif(site, '') AS site, patient_id,
           CAST(discharged_at AS DATE) AS discharged_on
    FROM discharges WHERE discharged_at IS NOT NULL),
later AS (
    SELECT stay_id, b.* FROM stays JOIN ({DATED_BOOKINGS}) b USING (patient_id)
    WHERE appt_date > discharged_on),
visits AS (
    SELECT stay_id, row_ord, specialty_name, appt_date FROM later WHERE status = 'Atendida'
    QUALIFY row_number() OVER (PARTITION BY stay_id ORDER BY appt_date, row_ord) = 1)
SELECT stay_id, site, discharged_on, row_ord AS followup_row_ord,
       specialty_name AS followup_specialty,
       CAST(appt_date - discharged_on AS INT) AS days_to_followup,
       (SELECT count(*) FROM later
        WHERE later.stay_id = stays.stay_id AND status = 'Incumplida'
          AND (visits.appt_date IS NULL OR later.appt_date < visits.appt_date)) AS no_shows
FROM stays LEFT JOIN visits USING (stay_id)"""

OBLIGATIONS_BY_CONTRACT = """
WITH entries AS (
    SELECT contract_no, fiscal_year, obligation_id, commitment_id, amount,
           min(contractor) AS contractor
    FROM obligations GROUP BY ALL),
spread AS (
    SELECT *, count(DISTINCT commitment_id)
                  OVER (PARTITION BY contract_no, fiscal_year, obligation_id) AS parts
    FROM entries)
SELECT contract_no, fiscal_year, min(contractor) AS contractor,
       count(DISTINCT obligation_id) AS obligations, count(DISTINCT commitment_id) AS commitments,
       count(DISTINCT obligation_id) FILTER (parts > 1) AS split_obligations,
       CAST(coalesce(sum(amount) FILTER (amount > 0), 0) AS DECIMAL(28, 2)) AS gross_amount,
       CAST(coalesce(sum(amount) FILTER (amount < 0), 0) AS DECIMAL(28, 2)) AS reversed_amount,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS net_amount
FROM spread GROUP BY ALL"""
