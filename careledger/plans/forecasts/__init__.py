"""No-show, wait time and demand models trained on historical bookings."""
