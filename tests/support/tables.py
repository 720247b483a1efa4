"""Helpers for writing, reading and comparing tables represented as lists of dictionaries."""

import json
from contextlib import contextmanager
from pathlib import Path
from tempfile import TemporaryDirectory
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from vitrina.schema.tables import ALL_TABLES

MUSEUM = {"id_museo": 1, "nombre": "Museo de Arte 100%"}


def number_rows(rows, pending, first=1, key="seq"):
    return [
        {**row, key: number, "pendiente": pending}
        for number, row in enumerate(rows, first)
    ]


def write_table(path, name, rows):
    """Write rows to one Parquet file using the named table's schema. Omitted columns are null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(ALL_TABLES[name].schema)), path
    )


def write_tables(folder, **tables):
    """Write a complete dataset. Omitted tables are written empty."""
    for name in ALL_TABLES:
        write_table(Path(folder) / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def read_tables(folder):
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        for name in ALL_TABLES
    }


def records(df):
    return [row.asDict(recursive=True) for row in df.collect()]


def count_scanned_rows(collected_df):
    """Return the number of rows output by the file scans of an already collected DataFrame."""

    def sum_scan_rows(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_scan_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        return sum(
            sum_scan_rows(node.children().apply(n))
            for n in range(node.children().size())
        )

    return sum_scan_rows(collected_df._jdf.queryExecution().executedPlan())


@contextmanager
def capture_row_metrics(spark):
    """Capture input, shuffle and output metrics for the Spark jobs run inside the block.

    The ``read``, ``shuffled`` and ``wrote`` row counts and ``shuffled_bytes`` are summed on exit
    from an event log scoped to the block. ``most_fetched`` is the maximum number of shuffle
    records read by a single task.
    """
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = SimpleNamespace()
    log_conf = jvm.SparkConf(False).set("spark.eventLog.compress", "false")
    log_conf.set("spark.eventLog.rolling.enabled", "false")
    with TemporaryDirectory() as folder:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "measured",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(folder).as_uri()),
            log_conf,
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            yield metrics
        finally:
            context.listenerBus().waitUntilEmpty(120_000)
            context.removeSparkListener(listener)
            listener.stop()
        with Path(folder, "measured").open(encoding="utf-8") as events:
            tasks = [
                json.loads(line)
                for line in events
                if "SparkListenerTaskEnd" in line[:40]
            ]
    tasks = [task["Task Metrics"] for task in tasks if "Task Metrics" in task]
    metrics.read = sum(task["Input Metrics"]["Records Read"] for task in tasks)
    shuffles = [task["Shuffle Write Metrics"] for task in tasks]
    metrics.shuffled = sum(shuffle["Shuffle Records Written"] for shuffle in shuffles)
    metrics.shuffled_bytes = sum(
        shuffle["Shuffle Bytes Written"] for shuffle in shuffles
    )
    shuffle_read_counts = (
        task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks
    )
    metrics.most_fetched = max(shuffle_read_counts, default=0)
    metrics.wrote = sum(task["Output Metrics"]["Records Written"] for task in tasks)


def run_sql(statement, folder):
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        relation = connection.sql(statement)
        return [dict(zip(relation.columns, row)) for row in relation.fetchall()]


def assert_same_rows(actual, expected):
    """Assert equal columns and rows, ignoring row order, with 1e-9 relative float tolerance."""

    def sort_rows(rows):
        return sorted(
            rows,
            key=lambda row: repr([v for v in row.values() if type(v) is not float]),
        )

    def with_float_tolerance(row):
        return {
            k: pytest.approx(v, rel=1e-9) if type(v) is float else v
            for k, v in row.items()
        }

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)}, expected {list(expected_row)}"
        assert actual_row == with_float_tolerance(
            expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
