"""Default reporting period for jobs when the caller does not specify one."""

from datetime import date

HISTORY_END = date(2025, 12, 31)
REPORT_YEAR = HISTORY_END.year
INTAKE_DATE = date(2026, 6, 30)
