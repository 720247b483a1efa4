"""Shared intake job framework: apply pending requests to a snapshot and publish the next one."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.rules import ACCEPTED, REJECTED, any_of
from vitrina.schema.layouts import LAYOUTS
from vitrina.schema.spec import Table
from vitrina.sources.dataset import Dataset
from vitrina.sources.journal import filter_unseen_requests
from vitrina.sources.parallel import map_concurrently
from vitrina.sources.parts import ALL_ROWS_PREDICATE, Parts
from vitrina.sources.revisions import IS_STORED, revise
from vitrina.sources.scratch import output_folder
from vitrina.sources.snapshot import Revision, Snapshot, Tables, publish

RUN_REPORT = "run_report"


@dataclass(frozen=True)
class Outcome:
    """A job's checkpointed requests with their ``reject_code``, and its output tables."""

    verdicts: DataFrame
    tables: Mapping[str, DataFrame | Revision]


@dataclass(frozen=True)
class Job:
    """An intake job: a request feed and the function that accepts or rejects its requests.

    ``scope`` is a SQL predicate that selects the job's requests from a shared table. Output rows
    are appended, except for revisions, which replace existing files. If ``updates`` lists columns
    of the feed, ``revising`` is used to replace stored rows with the output rows that have the
    same ids. A job that ``follows`` an upstream job also receives that job's accepted requests, or
    None if it did not run.
    """

    name: str
    feed: Table
    decide: Callable[..., Outcome]
    scope: str = ALL_ROWS_PREDICATE
    updates: tuple[str, ...] = ()
    follows: str | None = None
    parameters: Mapping[str, str] = field(default_factory=dict)
    revising: Callable[..., Revision] = revise

    @property
    def is_request(self) -> str:
        """The SQL predicate that selects the feed rows this job processes."""
        return (
            self.scope if self.feed.requests_only else f"pendiente AND ({self.scope})"
        )

    @property
    def accepted(self) -> str:
        return f"accepted_{self.name}"

    @property
    def quarantine(self) -> str:
        return f"quarantine_{self.name}"


@dataclass(frozen=True)
class Result:
    """A job's output from one run (``written``) and the ``snapshot`` that the run published."""

    job: Job
    written: Snapshot
    snapshot: Snapshot

    def verdicts(self) -> DataFrame:
        """Return every request with its ``reject_code``."""
        accepted = self.written.read(self.job.accepted)
        return accepted.unionByName(self.written.read(self.job.quarantine))

    def stored(self) -> DataFrame:
        """Return the stored rows of the feed table after the run."""
        return self.snapshot.read(self.job.feed.name).filter(IS_STORED)

    def merged(self, *changed_columns: str) -> DataFrame:
        """Return the stored feed rows plus rejected requests with ``changed_columns`` nulled."""
        rejected = self.written.read(self.job.quarantine).drop(*changed_columns)
        return self.stored().unionByName(rejected, allowMissingColumns=True)


def to_stored_rows(verdicts: DataFrame, table: Table) -> DataFrame:
    """Convert accepted requests to stored rows of ``table``."""
    return (
        verdicts.filter(ACCEPTED)
        .withColumn("pendiente", F.lit(False))
        .select(*table.columns)
    )


def run_job(
    spark: SparkSession, job: Job, source: str, output: str | None, inbox: str | None
) -> Result:
    """Run one job and publish a full snapshot to ``output``, leaving other feeds pending."""
    _, (result,) = run_jobs(
        spark, [job], source, output_folder(spark, output, job.name), inbox
    )
    return result


def run_jobs(
    spark: SparkSession,
    jobs: Sequence[Job],
    source: str,
    output: str,
    inbox: str | None,
) -> tuple[Snapshot, list[Result]]:
    """Run ``jobs`` concurrently against the same stored rows, then publish the next snapshot.

    Each job publishes its own tables first, so a restart reruns only the unfinished jobs.
    """
    db = Dataset(spark, source, inbox=inbox, verify=True)
    input_params = {"source": db.folder, "inbox": db.inbox or ""}

    def run_chain(
        job: Job, upstream_accepted: DataFrame | None = None
    ) -> list[tuple[Job, Snapshot]]:
        job_output = publish(
            spark,
            f"{output}/{job.name}",
            lambda: _process_job(db, job, upstream_accepted),
            parameters={**input_params, **job.parameters},
            layouts=LAYOUTS,
        )
        chain = [(job, job_output)]
        for downstream_job in (other for other in jobs if other.follows == job.name):
            chain += run_chain(downstream_job, job_output.read(job.accepted))
        return chain

    job_names = [job.name for job in jobs]
    chains = map_concurrently(
        spark, run_chain, [job for job in jobs if job.follows not in job_names]
    )
    runs = [run for chain in chains for run in chain]

    carried_parts = [
        (name, _get_retained_parts(db, name, runs))
        for name in db.names
        if name != RUN_REPORT
    ]
    for _, job_output in runs:
        carried_parts += [
            (name, replace(parts, replaces=()))
            for name, parts in job_output.tables.items()
        ]
    snapshot = publish(
        spark,
        output,
        lambda: _get_pending_requests(db, runs),
        carried=carried_parts,
        parameters={**input_params, "jobs": ",".join(job_names)},
        layouts=LAYOUTS,
    )
    return snapshot, [Result(job, job_output, snapshot) for job, job_output in runs]


def read_previous_verdicts(db: Dataset, job: Job) -> DataFrame | None:
    """Read the verdicts of all previous runs of ``job`` in this dataset, or None if it never ran."""
    if job.accepted not in db.names:
        return None
    return db.read(job.accepted).unionByName(db.read(job.quarantine))


def _process_job(
    db: Dataset, job: Job, upstream_accepted: DataFrame | None
) -> dict[str, DataFrame | Revision]:
    requests = db.pending(job.feed).filter(job.scope)
    if (previous_verdicts := read_previous_verdicts(db, job)) is not None:
        requests = filter_unseen_requests(requests, previous_verdicts, job.feed.row_id)

    outcome = (
        job.decide(db, requests, upstream_accepted)
        if job.follows
        else job.decide(db, requests)
    )
    report = outcome.verdicts.groupBy(
        F.lit(job.name).alias("job"),
        F.coalesce("reject_code", F.lit("accepted")).alias("outcome"),
    ).agg(F.count("*").alias("n_requests"))
    tables = {
        **outcome.tables,
        job.accepted: outcome.verdicts.filter(ACCEPTED),
        job.quarantine: outcome.verdicts.filter(REJECTED),
        RUN_REPORT: report,
    }
    if job.updates:
        name = job.feed.name
        tables[name] = job.revising(db.parts(name), job.feed, tables[name], job.updates)
    return tables


def _get_retained_parts(
    db: Dataset, table_name: str, runs: Sequence[tuple[Job, Snapshot]]
) -> Parts:
    """Return the table's parts, excluding processed requests and rewritten rows."""
    has_new_parts = any(table_name in job_output.tables for _, job_output in runs)
    parts = db.measured_parts(table_name) if has_new_parts else db.parts(table_name)
    for job, job_output in runs:
        if table_name == job.feed.name:
            parts = parts.without(job.is_request)
        if table_name in job_output.tables and (
            replaced_files := job_output.tables[table_name].replaces
        ):
            # Replaced files stay listed only because they may contain another job's requests.
            exclude_predicate = (
                IS_STORED
                if table_name == job.feed.name and job.scope != ALL_ROWS_PREDICATE
                else ALL_ROWS_PREDICATE
            )
            parts = parts.naming(db.spark, replaced_files).without(
                exclude_predicate, replaced_files
            )
    return parts


def _get_pending_requests(db: Dataset, runs: Sequence[tuple[Job, Snapshot]]) -> Tables:
    """Return the inbox rows that no job processed or wrote, to be copied into the snapshot."""
    pending = {name: df for name in db.names if (df := db.arrivals(name)) is not None}
    for job, job_output in (run for run in runs if run[0].feed.name in pending):
        name = job.feed.name
        pending[name] = pending[name].filter(f"NOT {any_of([job.is_request])}")
        if job.updates:
            pending[name] = pending[name].join(
                job_output.read(name), job.feed.row_id, "left_anti"
            )
    return {name: df for name, df in pending.items() if not df.isEmpty()}
