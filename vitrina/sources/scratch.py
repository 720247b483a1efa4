"""Intermediate results, persisted in the cluster's shared folder to survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vitrina.session import is_local
from vitrina.sources import files

Save = Callable[[DataFrame], DataFrame]

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_MAX_PLAUSIBLE_BYTES = 10**100
_UNKNOWN_BYTES = 2**63 - 1


def shared_folder(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir`` or, if unset, the SparkContext's checkpoint directory.

    Only a local session may omit both, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local(sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="vitrina-"))
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, output: str | None, job: str) -> str:
    """Return ``output`` if given, otherwise a unique path for ``job`` under the shared folder."""
    if output is not None:
        return str(output)
    return f"{shared_folder(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"


@contextmanager
def scratch_tables(spark: SparkSession, job: str) -> Iterator[Save]:
    """Yield a function that materializes a DataFrame as a temporary table in the shared folder.

    Unlike checkpoints, these tables support column pruning and have accurate size statistics. They
    are deleted on exit, so checkpoint any result that is needed afterwards.
    """
    with files.temporary_folder(spark, shared_folder(spark), job) as folder:

        def save(rows: DataFrame) -> DataFrame:
            path = f"{folder}/{uuid.uuid4().hex}"
            rows.write.parquet(path)
            return spark.read.schema(rows.schema).parquet(path)

        yield save


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``, which is the file size for a plain scan."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def scanned_bytes(rows: DataFrame) -> int:
    """Return the total size of the input files of ``rows``. Joins do not inflate this value."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    sizes = (
        scan.stats().sizeInBytes()
        for scan in scans
        if scan.nodeName() == "LogicalRelation"
    )
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` and truncate the lineage.

    Spark's checkpoint inherits the plan's size estimate, and every join multiplies two estimates.
    In iterative jobs the estimate soon has so many digits that planning runs out of memory. Above
    ``_MAX_PLAUSIBLE_BYTES``, the rows are written to Parquet instead, which resets the estimate to
    the actual file size.
    """
    spark = rows.sparkSession
    if estimated_bytes(rows) > _MAX_PLAUSIBLE_BYTES:
        path = output_folder(spark, None, "checkpoint")
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return rows.checkpoint()


def checkpoint_with_metric(rows: DataFrame, agg_expr: str) -> tuple[DataFrame, Any]:
    """Checkpoint ``rows`` and compute one SQL aggregate in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        rows.observe(observation, F.expr(agg_expr).alias("measure"))
    )
    return checkpointed_df, observation.get["measure"]


def checkpoint_with_count(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and count those that meet a SQL condition."""
    return checkpoint_with_metric(rows, f"count_if({condition})")
