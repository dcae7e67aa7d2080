"""Test that every query with an exact result matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from careledger.plans.appointments import queries as appointments
from careledger.plans.appointments import sql as appointments_sql
from careledger.plans.deliveries import queries as deliveries
from careledger.plans.deliveries import sql as deliveries_sql
from careledger.plans.extracts import queries as extracts
from careledger.plans.extracts import sql as extracts_sql
from careledger.plans.incremental import queries as incremental
from careledger.plans.incremental import sql as incremental_sql
from careledger.plans.indicators import queries as indicators
from careledger.plans.indicators import sql as indicators_sql
from careledger.streaming import queries as streams
from careledger.streaming import sql as streams_sql
from tests.support import LARGE_INPUT_CONF, assert_matches_sql, settings

SQL_BY_QUERY = {
    appointments.appointment_summary: appointments_sql.APPOINTMENT_SUMMARY,
    appointments.appointment_detail: appointments_sql.APPOINTMENT_DETAIL,
    appointments.appointment_reports: appointments_sql.REPORT_SIZES,
    appointments.open_slots: appointments_sql.OPEN_SLOTS,
    appointments.unmapped_services: appointments_sql.UNMAPPED_SERVICES,
    appointments.visit_type_errors: appointments_sql.VISIT_TYPE_ERRORS,
    appointments.agenda_enrich: appointments_sql.AGENDA_ENRICH,
    appointments.service_lookup_load: appointments_sql.SERVICE_LOOKUP,
    appointments.service_mapping: appointments_sql.SERVICE_MAPPING,
    appointments.booking_waits: appointments_sql.BOOKING_WAITS,
    appointments.slot_rebookings: appointments_sql.SLOT_REBOOKINGS,
    appointments.category_cleanup: appointments_sql.CATEGORY_SPELLINGS,
    appointments.input_validation: appointments_sql.INVALID_VALUES,
    appointments.booking_agenda_reconciliation: appointments_sql.BOOKING_AGENDA_RECONCILIATION,
    appointments.unmapped_service_worklist: appointments_sql.UNMAPPED_SERVICE_WORKLIST,
    appointments.status_counts: appointments_sql.STATUS_COUNTS,
    appointments.status_crosstab: appointments_sql.STATUS_CROSSTAB,
    appointments.rebooking_counts: appointments_sql.REBOOKING_COUNTS,
    appointments.attended_breakdown: appointments_sql.ATTENDED_BREAKDOWN,
    appointments.mean_wait_by_visit_type: appointments_sql.MEAN_WAIT_BY_VISIT_TYPE,
    appointments.summary_checks: appointments_sql.SUMMARY_CHECKS,
    appointments.summary_extended: appointments_sql.SUMMARY_EXTENDED,
    appointments.summary_zero_filled: appointments_sql.SUMMARY_ZERO_FILLED,
    appointments.payer_scoped_summary: appointments_sql.BUSIEST_PAYER_SUMMARY,
    appointments.summary_monthly_rollup: appointments_sql.SUMMARY_MONTHLY_ROLLUP,
    appointments.detail_workbook_export: appointments_sql.DETAIL_IN_MONTHLY_WORKBOOKS,
    appointments.summary_workbook_export: appointments_sql.SUMMARY_IN_KEY_ORDER,
    deliveries.download_links: deliveries_sql.DOWNLOAD_LINKS,
    extracts.outpatient_nightly: extracts_sql.SUMMARY_BY_NIGHT,
    extracts.inpatient_consults_nightly: extracts_sql.CONSULTS_BY_MONTH,
    extracts.discharges_nightly: extracts_sql.DISCHARGES_BY_MONTH,
    extracts.readmissions_nightly: extracts_sql.READMISSIONS_BY_WINDOW,
    extracts.production_nightly: extracts_sql.PRODUCTION_BY_MONTH,
    extracts.production_transform: extracts_sql.PRODUCTION_REPORT,
    extracts.record_usage_nightly: extracts_sql.RECORD_USAGE_BY_DAY,
    extracts.pharmacy_consumption_nightly: extracts_sql.CONSUMPTION_BY_MONTH,
    extracts.pharmacy_inventory_snapshot: extracts_sql.INVENTORY,
    extracts.obligations_yearly: extracts_sql.OBLIGATIONS_OF_YEAR,
    extracts.catalogue_night_run: extracts_sql.NIGHTLY_RUN_LOG,
    extracts.window_extract: extracts_sql.PRODUCTION_IN_WINDOW,
    extracts.csv_export: extracts_sql.CONSULTS_FROM_CSV,
    extracts.backfill_plan: extracts_sql.BACKFILL_PLAN,
    extracts.nightly_extract_volumes: extracts_sql.NIGHTLY_EXTRACT_VOLUMES,
    extracts.late_rows_missed: extracts_sql.LATE_ROWS_MISSED,
    extracts.truncation_audit: extracts_sql.TRUNCATION_LOSSES,
    extracts.reporting_calendar: extracts_sql.REPORTING_CALENDAR,
    incremental.refresh_open_periods: incremental_sql.REFRESHED_ISSUES,
    streams.stream_appointment_summary: appointments_sql.APPOINTMENT_SUMMARY,
    streams.stream_slot_rebookings: appointments_sql.SLOT_REBOOKINGS,
    streams.stream_agenda_enrich: appointments_sql.AGENDA_ENRICH,
    streams.stream_booking_audits: streams_sql.BOOKING_EXCEPTIONS,
    streams.stream_period_refresh: streams_sql.CONSULTS_BY_PERIOD,
    streams.stream_record_usage_daily: streams_sql.DAILY_RECORD_USAGE,
    indicators.wait_indicator_monthly: indicators_sql.WAIT_INDICATOR_MONTHLY,
    indicators.wait_trend: indicators_sql.WAIT_TREND,
    indicators.preferred_date_delay: indicators_sql.PREFERRED_DATE_DELAY,
    indicators.slot_utilisation: indicators_sql.SLOT_UTILISATION,
    indicators.cancelled_slot_recovery: indicators_sql.CANCELLED_SLOT_RECOVERY,
    indicators.patient_rebooking_episodes: indicators_sql.PATIENT_REBOOKING_EPISODES,
    indicators.locality_access: indicators_sql.LOCALITY_ACCESS,
    indicators.readmission_chains: indicators_sql.READMISSION_CHAINS,
    indicators.inpatient_monthly: indicators_sql.INPATIENT_MONTHLY,
    indicators.pharmacy_stock_cover: indicators_sql.PHARMACY_STOCK_COVER,
    indicators.pharmacy_expiry_risk: indicators_sql.PHARMACY_EXPIRY_RISK,
    indicators.bed_occupancy_daily: indicators_sql.BED_OCCUPANCY_DAILY,
    indicators.waiting_list_daily: indicators_sql.WAITING_LIST_DAILY,
    indicators.discharge_followup: indicators_sql.DISCHARGE_FOLLOWUP,
    indicators.obligations_by_contract: indicators_sql.OBLIGATIONS_BY_CONTRACT,
}


@pytest.fixture(scope="module", params=["small", "awkward", "empty"])
def comparisons(request, spark):
    """Run the selected SQL comparisons concurrently on one dataset and yield futures by query.

    The edge-case (`awkward`) dataset uses the large-input code paths, which split skewed groups.
    """
    data_dir = request.getfixturevalue(request.param)
    tests = [item for item in request.session.items if item.module is request.module]
    selected_queries = dict.fromkeys(item.callspec.params["query"] for item in tests)

    def compare(query):
        assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)

    conf_overrides = LARGE_INPUT_CONF if request.param == "awkward" else {}
    with settings(spark, conf_overrides), ThreadPoolExecutor(
        4
    ) as batch_pool, ThreadPoolExecutor(1) as serial_pool:
        pools = {streams.__name__: serial_pool}
        yield {
            q: pools.get(q.__module__, batch_pool).submit(compare, q)
            for q in selected_queries
        }


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
