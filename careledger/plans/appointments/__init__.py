"""Outpatient appointments: five reports built from the bookings, agenda and service lookup."""
