"""Management indicators for wait times, slots, patients, hospital stays and stock."""
