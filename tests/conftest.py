import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest

from tests.support.messy import generate_messy_tables, apply_extreme_values
from tests.support.tables import MUSEUM, records, write_tables
from vitrina import jobs
from vitrina.operators.skew import MAX_GROUP_ROWS
from vitrina.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the time zone, so use one with DST and a half-hour offset.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cramped(spark):
    """Return a session with a low group size limit, so small groups trigger skew handling."""
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS, 12)
    session.conf.set("spark.sql.shuffle.partitions", 3)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.fixture(scope="session")
def folder_of(tmp_path_factory):
    """Resolve a dataset name to its directory; generate ``messy-<seed>`` and ``extreme-<seed>``."""

    @cache
    def get_dataset_dir(dataset):
        if dataset.startswith(("messy-", "extreme-")):
            tables = generate_messy_tables(seed=int(dataset.split("-")[1]))
            tables = (
                apply_extreme_values(tables)
                if dataset.startswith("extreme-")
                else tables
            )
            return write_tables(tmp_path_factory.mktemp("messy"), **tables)
        if "TEST_DATA_DIR" not in os.environ:
            pytest.fail(
                "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
            )
        return str(Path(os.environ["TEST_DATA_DIR"]) / dataset)

    return get_dataset_dir


@pytest.fixture
def run(spark, tmp_path_factory):
    """Run a job on the given tables and return selected columns, sorted by all output columns."""

    def run_job(job, columns, parameters=None, **tables):
        source = write_tables(
            tmp_path_factory.mktemp("case"), **{"museo": [MUSEUM], **tables}
        )
        result_df = job(spark, source, **(parameters or {}))
        rows = result_df.orderBy(result_df.columns).select(*columns.split()).collect()
        return [tuple(row) if len(row) > 1 else row[0] for row in rows]

    return run_job


@pytest.fixture(scope="module")
def _started(request, spark, cramped, folder_of):
    """Submit all of the module's test jobs concurrently, since query planning dominates runtime."""

    def run_job(job, dataset, dataset_dir):
        session = cramped if dataset.endswith("-cramped") else spark
        return records(getattr(jobs, job)(session, dataset_dir))

    cases = dict.fromkeys(
        (item.callspec.params["job"], item.callspec.params["dataset"])
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    )
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_job, *case, folder_of(case[1])) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(_started, job, dataset):
    """Return the output rows of ``job`` on ``dataset``; a -cramped suffix selects that session."""
    return _started[job, dataset].result()
