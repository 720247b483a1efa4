"""Data quality checks that validate whole tables against their declared constraints."""
