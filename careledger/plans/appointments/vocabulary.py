"""Recognised category values (after title-casing) and the shared slot and group keys."""

ATTENDED = "Atendida"
CANCELLED = "Cancelada"
NOT_SEEN = "Inatencion"
NO_SHOW = "Incumplida"
FIRST_VISIT = "Primer Vez"
FOLLOW_UP = "Control"
REFERRAL = "Remision"
LINKED = "Vinculado"
SUBSIDISED = "Subsidiado"
CONTRIBUTORY = "Contributivo"
OTHER = "Otro"
EXTRA, NORMAL = "Extra", "Normal"
REBOOKED = "Reprogramada"
NOT_REBOOKED = "No Reprogramada"

CATEGORIES = {
    "status": (ATTENDED, CANCELLED, NOT_SEEN, NO_SHOW),
    "visit_type": (FIRST_VISIT, FOLLOW_UP, REFERRAL),
    "affiliation": (LINKED, SUBSIDISED, CONTRIBUTORY, OTHER),
    "assignment_type": (EXTRA, NORMAL),
}

# Composite key of a slot in a doctor's calendar. Excludes patient and payer.
SLOT_KEYS = ("site", "specialty_name", "doctor_name", "appt_date", "appt_time")

# Grouping columns that define the grain of the summary.
GROUP_KEYS = ("payer", "appt_date", "service_class", "site", "service_line")
