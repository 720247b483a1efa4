"""Shared helpers for the corpus operator tests. All text is synthetic."""

import string

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string"
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "document",
    "turn",
    "count",
    "words",
    "key",
    "node",
    "hash",
    "group",
    "a.b",
]


def create_partitioned_df(spark, rows, schema=DOCUMENTS_SCHEMA, partitions=3):
    """Create a DataFrame from ``rows`` with at most ``partitions`` partitions."""
    schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(partitions)


def with_conflicting_columns(df, *extra):
    return df.selectExpr(
        "*", *(f"'theirs' AS `{name}`" for name in [*CONFLICTING_COLUMNS, *extra])
    )


def assert_conflicting_columns_preserved(rows):
    assert rows and all(
        row[name] == "theirs" for row in rows for name in CONFLICTING_COLUMNS
    )


def random_words(rng, count):
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(5, 9)))
        for _ in range(count)
    ]


def reference_connected_components(nodes, edges):
    """Return each node's component by propagating the minimum label until convergence."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if labels[src] != labels[dst]:
                labels[src] = labels[dst] = min(labels[src], labels[dst])
                changed = True
    return labels


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df):
    assert not any(
        keyword in get_executed_plan(df) for keyword in ("Python", "Arrow", "Pandas")
    )
