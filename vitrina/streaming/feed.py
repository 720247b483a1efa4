"""Read a table as a stream and commit each micro-batch to a journal exactly once."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from vitrina.operators.skew import union_by_name
from vitrina.schema.spec import Table
from vitrina.sources import files
from vitrina.sources.dataset import Dataset
from vitrina.sources.journal import BatchProcessor, Journal

# Late data is always accepted, so aggregation state is never evicted. RocksDB keeps it off-heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed(
    db: Dataset, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's rows, oldest files first. New files are expected in ``<table>.parquet/``."""
    options = {"maxFileAge": "36500d"}
    if files_per_batch is not None:
        options["maxFilesPerTrigger"] = str(files_per_batch)

    parts = db.parts(table.name)
    landing_path = f"{db.folder}/{table.name}.parquet"
    file_groups = defaultdict(list)
    for path in dict.fromkeys([*parts.paths, landing_path]):
        resolved_path = (
            files.resolve_existing_path(db.spark, path) if path in parts.paths else path
        )
        folder, name = resolved_path.rsplit("/", 1)
        file_groups[folder, parts.counts(path)].append(name)

    def read_stream(folder: str, names: list[str]) -> DataFrame:
        # The file stream source rejects individual files unless they are given as a glob pattern.
        pattern = f"{folder}/{{{','.join(names)}}}"
        return db.spark.readStream.load(pattern, "parquet", table.schema, **options)

    return union_by_name(
        read_stream(folder, names).filter(predicate)
        for (folder, predicate), names in file_groups.items()
    )


def run_stream(
    stream_df: DataFrame,
    journal: Journal,
    process_batch: BatchProcessor,
    every: str | None,
) -> None:
    """Run ``process_batch`` on each micro-batch and commit the result to the journal.

    The query resumes from the streaming checkpoint in the journal's folder. Batch n becomes commit
    n + 1, reserving commit 0 for the initial state. After a restart Spark may replay the last
    batch; it is evaluated to rebuild the streaming state, but not applied again.
    """
    checkpoint_path = f"{journal.folder}/progress"
    if journal.last_commit > 0 and not files.exists(journal.spark, checkpoint_path):
        raise FileNotFoundError(
            f"{checkpoint_path} is gone, so applied batches cannot be told from new"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < journal.last_commit:
            batch_df.write.format("noop").mode("append").save()
        journal.commit(batch_id + 1, lambda: process_batch(batch_df))

    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    with _temporary_conf_defaults(journal.spark, _STATE_SETTINGS):
        query = writer.start(checkpointLocation=checkpoint_path)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    journal.commit(
        0, lambda: process_batch(journal.spark.createDataFrame([], stream_df.schema))
    )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
