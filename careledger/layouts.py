"""Column layouts and schemas for input reports and tables, and headers for published output."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import LongType, StringType, StructField, StructType

# String columns of the booking report, agenda report and service lookup, in source order.
BOOKINGS = (
    "booking_id",
    "booked_on",
    "payer_id",
    "payer",
    "specialty_code",
    "specialty_name",
    "appt_date",
    "appt_time",
    "visit_type",
    "preferred_date",
    "admin_unit",
    "site",
    "doctor_id",
    "doctor_name",
    "status",
    "duration",
    "clerk_id",
    "clerk_group",
    "admission_id",
    "patient_surname1",
    "patient_surname2",
    "patient_name",
    "birth_date",
    "age",
    "patient_id",
    "patient_id_type",
    "phone",
    "patient_sex",
    "service",
    "specialty_alt",
    "validation_type",
    "appt_kind",
    "affiliation",
    "source_wait_provider",
    "source_wait_patient",
    "procedure_code",
    "cma_code",
)
AGENDA = (
    "booking_source",
    "booking_id",
    "booked_on",
    "card_id",
    "payer_id",
    "payer",
    "billing_concept",
    "procedure_code",
    "specialty_code",
    "specialty_name",
    "appt_date",
    "appt_time",
    "visit_type",
    "preferred_date",
    "admin_unit",
    "site",
    "doctor_id",
    "doctor_name",
    "status",
    "duration",
    "clerk_id",
    "clerk_name",
    "clerk_surname1",
    "clerk_surname2",
    "admission_id",
    "patient_surname1",
    "patient_surname2",
    "patient_name",
    "birth_date",
    "patient_id",
    "patient_id_type",
    "nationality",
    "phone",
    "patient_sex",
    "neighbourhood_code",
    "neighbourhood_name",
    "locality_code",
    "locality_name",
    "service",
    "regime",
    "clerk_group",
    "assignment_type",
)
SERVICES = ("service", "specialty_group", "service_line", "service_class")

REPORTS = {"bookings": BOOKINGS, "agenda": AGENDA}

# Spanish output headers for the detail report and its audits.
DETAIL_HEADERS = {
    "booking_id": "Documento de la Cita",
    "booked_on": "Fecha de Grabacion",
    "payer_id": "Identificacion del Responsable",
    "payer": "Nombre Responsable",
    "specialty_code": "Especialidad",
    "specialty_name": "Nombre Especialidad",
    "appt_date": "Fecha Cita",
    "appt_time": "Hora Cita",
    "visit_type": "TIPO CITA",
    "preferred_date": "Fecha Preferencia Paciente",
    "admin_unit": "Estructura Administrativa",
    "site": "Sede",
    "doctor_id": "Medico",
    "doctor_name": "Nombre Medico",
    "status": "Estado Cita",
    "duration": "Duracion Cita",
    "clerk_id": "Usuario",
    "clerk_group": "Grupo Usuario",
    "admission_id": "Ingreso",
    "patient_surname1": "Primer Apellido Paciente",
    "patient_surname2": "Segundo Apellido Paciente",
    "patient_name": "Nombre Paciente",
    "birth_date": "Fecha Nacimiento",
    "age": "EDAD",
    "patient_id": "Identificacion",
    "patient_id_type": "Tipo Doc",
    "phone": "Telefono",
    "patient_sex": "Sexo Paciente",
    "service": "Servicio Nieto",
    "specialty_alt": "Especialidad2",
    "validation_type": "Tipo Valida",
    "appt_kind": "Tipo de Cita",
    "affiliation": "Vinculacion",
    "source_wait_provider": "OPORTUNIDAD_INST",
    "source_wait_patient": "OPORTUNIDAD_USU",
    "procedure_code": "Codigo Producto (CUPS)",
    "cma_code": "CMACODIGO",
    "assignment_type": "Tipo Asignacion",
    "nationality": "Nacionalidad",
    "neighbourhood_code": "Barrio",
    "neighbourhood_name": "Nombre Barrio",
    "locality_code": "Localidad",
    "locality_name": "Nombre Localidad",
    "specialty_group": "Nombre Especialidad CIP AJUST",
    "service_line": "nieto CIP AJUST FECHA CITA",
    "service_class": "TIPO 2",
    "wait_days": "Oportunidad",
    "rebooking": "Reprogramadas",
}

# Output headers for the summary report; the last five columns are optional.
SUMMARY_HEADERS = {
    "payer": "Responsable",
    "appt_date": "Fecha",
    "service_class": "Tipo",
    "site": "Sede",
    "service_line": "Nieto",
    "scheduled": "Programado",
    "effective": "Reales",
    "assigned": "Asignadas",
    "rebooked": "Reprogramada",
    "cancelled": "Cancelada",
    "not_seen": "Inatencion",
    "no_show": "Inasistencia",
    "attended_first": "Primer_Vez",
    "attended_followup": "Control",
    "aff_linked": "Vinculado",
    "aff_subsidised": "Subsidiado",
    "aff_contributory": "Contributivo",
    "aff_other": "Otro",
    "booked_first": "asig_primer_vez",
    "wait_first": "dias_primer_vez",
    "booked_followup": "asig_control",
    "wait_followup": "dias_control",
    "reported_hours": "horas_inf",
    "mean_wait_first": "oportunidad_primera_vez",
    "mean_wait_followup": "oportunidad_control",
    "visit_check": "val1",
    "affiliation_check": "val2",
}


def report_schema(layout: Iterable[str]) -> StructType:
    """Build a schema with the source row number followed by the layout's columns as strings."""
    fields = [StructField(name, StringType()) for name in layout]
    return StructType([StructField("row_ord", LongType()), *fields])


# `recorded_at` and `landed_at` are UTC; all other timestamps are local wall-clock time.
TABLE_SCHEMAS: dict[str, StructType | str] = {
    "bookings": report_schema(BOOKINGS),
    "agenda": report_schema(AGENDA),
    "services": report_schema(SERVICES),
    "report_files": "path string, landed_at timestamp_ntz, share_url string, content binary",
    "extract_jobs": """
        job_id bigint, name string, source string, format string, start_day int, end_day int,
        add_day int, monthly boolean, fixed_year int, grain string""",
    "discharges": """
        stay_id bigint, patient_id string, site string, ward string, payer string,
        admitted_at timestamp_ntz, discharged_at timestamp_ntz, diagnosis_code string,
        summary_note string, recorded_at timestamp_ntz""",
    "inpatient_consults": """
        consult_id bigint, stay_id bigint, site string, specialty_name string,
        requested_at timestamp_ntz, answered_at timestamp_ntz, reason string, reply string,
        recorded_at timestamp_ntz""",
    "production_lines": """
        line_id bigint, invoice_no string, patient_id string, payer string, site string,
        procedure_code string, diagnosis_code string, served_at timestamp_ntz, quantity int,
        amount decimal(18,2), remark string, recorded_at timestamp_ntz""",
    "record_usage": """
        entry_id bigint, record_kind string, form_code string, doctor_id string, site string,
        patient_id string, written_at timestamp_ntz, remark string, recorded_at timestamp_ntz""",
    "pharmacy_issues": """
        issue_id bigint, revision int, store_id bigint, drug_code string, patient_id string,
        issued_at timestamp_ntz, quantity int, amount decimal(18,2), directions string,
        recorded_at timestamp_ntz""",
    "pharmacy_stock": """
        lot_id bigint, store_id bigint, drug_code string, drug_name string, expires_on date,
        on_hand int, unit_cost decimal(18,2), storage_note string""",
    "obligations": """
        obligation_id bigint, commitment_id bigint, availability_id bigint, contract_no string,
        contractor string, fiscal_year int, issued_on date, amount decimal(18,2),
        subject string""",
}


class LayoutError(ValueError):
    """Raised when an input's columns do not match its declared layout."""
