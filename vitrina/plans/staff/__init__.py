"""Employees, their stints in each unit, and shift rosters."""
