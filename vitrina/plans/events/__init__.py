"""The event calendar: bookings, changes and their effect on sales."""
