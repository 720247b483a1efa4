"""Process all request feeds in a single run."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vitrina.defaults import INTAKE_DATE
from vitrina.plans.catalogue.works import REGISTER_WORKS
from vitrina.plans.events.bookings import REGISTER_EVENTS
from vitrina.plans.events.rescheduling import RESCHEDULE_EVENTS
from vitrina.plans.intake import RUN_REPORT, Job, run_jobs
from vitrina.plans.maintenance.records import REGISTER_MAINTENANCE
from vitrina.plans.placements.moves import REGISTER_PLACEMENTS
from vitrina.plans.staff.employees import build_employee_intake_job
from vitrina.plans.staff.stints import APPEND_STINTS
from vitrina.plans.structure.collections import INSERT_COLLECTIONS
from vitrina.plans.structure.hierarchy import REGISTER_ORG_UNITS, REGISTER_SPACES
from vitrina.plans.tickets.sales import ISSUE_TICKETS
from vitrina.sources.scratch import output_folder


def run_intake(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date = INTAKE_DATE,
    inbox: str | None = None,
) -> DataFrame:
    """Run the eleven intake jobs and publish the next snapshot in ``output``.

    All jobs read the same stored rows, so rows accepted by one job are visible to the others only
    in the next run. The exception is rescheduling, which also checks events booked in this run.
    ``source`` is not modified, and an interrupted run resumes when called with the same arguments.
    Returns the run report: request counts per job and outcome.
    """
    folder = output_folder(spark, output, "run_intake")
    snapshot, _ = run_jobs(spark, intake_jobs(as_of), source, folder, inbox)
    return snapshot.read(RUN_REPORT)


def intake_jobs(as_of: date) -> list[Job]:
    return [
        REGISTER_PLACEMENTS,
        ISSUE_TICKETS,
        REGISTER_EVENTS,
        RESCHEDULE_EVENTS,
        build_employee_intake_job(as_of),
        REGISTER_MAINTENANCE,
        REGISTER_ORG_UNITS,
        REGISTER_SPACES,
        REGISTER_WORKS,
        APPEND_STINTS,
        INSERT_COLLECTIONS,
    ]
