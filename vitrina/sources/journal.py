"""Incrementally updated tables with exactly-once batch commits."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.operators.reach import (
    MAX_LISTED_KEYS,
    build_range_predicate,
    build_equality_predicate,
)
from vitrina.operators.skew import semi_join
from vitrina.sources import files
from vitrina.sources.parts import Parts
from vitrina.sources.scratch import checkpoint
from vitrina.sources.snapshot import Tables, find_snapshot, publish

_COMMIT_PREFIX = "commit-"
_APPLIED_REQUESTS_TABLE = "applied_requests"

BatchProcessor = Callable[[DataFrame], Tables]


def filter_unseen_requests(
    requests_df: DataFrame, seen_df: DataFrame, *id_cols: str
) -> DataFrame:
    """Return a checkpointed DataFrame of the requests whose ID is not in ``seen_df``."""
    unseen_df = requests_df.join(
        seen_df.filter(in_batch_key_range(requests_df, id_cols)),
        list(id_cols),
        "left_anti",
    )
    return checkpoint(unseen_df.select(*requests_df.columns))


def in_batch_key_range(batch_df: DataFrame, key_cols: Sequence[str]) -> Column:
    """Build a predicate that limits each key column to its min/max range in the batch.

    IDs and dates mostly increase over time, so predicate pushdown skips most older Parquet data.
    """
    ranges = batch_df.agg(
        *(F.array(F.min(name), F.max(name)) for name in key_cols)
    ).collect()[0]
    predicate = F.lit(True)
    for name, bounds in zip(key_cols, ranges):
        # Pass bounds as strings, because a datetime literal would be read in the local time zone.
        low, high = (
            F.lit(str(bound)).try_cast(batch_df.schema[name].dataType)
            for bound in bounds
        )
        predicate &= F.col(name).between(low, high)
    return predicate


class Journal:
    """A folder of numbered snapshots, each applying one batch on top of the previous snapshot.

    Tables listed in ``keys`` are upserted on their non-null key; all others are append-only.
    A batch writes only its own rows, so its cost does not grow with the table. To limit the number
    of parts, every 16th commit compacts the last 16 commits, every 256th the last 256, and so on;
    ``fan_in`` sets that base. An existing journal loads its keys from the latest snapshot.

    ``owners`` maps a table to the owner ID column it is clustered by, so that ``read_for`` can
    skip the rows of other owners. ``alive`` maps a table to a SQL predicate that deleted rows fail.
    These tombstones mask earlier versions and are dropped when the whole table is compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Mapping[str, list[str]] | None = None,
        fan_in: int = 16,
        *,
        owners: Mapping[str, str] | None = None,
        alive: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)
        self.last_commit = -1
        self._keys = keys or {}
        self._fan_in = fan_in
        self._owners = owners or {}
        self._alive = alive or {}
        self._tables: Mapping[str, Parts] = {}
        commits = [
            n
            for n in files.children(spark, self.folder)
            if n.startswith(_COMMIT_PREFIX)
        ]
        for name in sorted(commits, reverse=True):
            snapshot = find_snapshot(spark, f"{self.folder}/{name}")
            if snapshot is not None:
                self.last_commit = int(name.removeprefix(_COMMIT_PREFIX))
                self._tables = snapshot.tables
                self._keys = {
                    table: key.split(",") for table, key in snapshot.parameters.items()
                }
                break

    def has(self, table_name: str) -> bool:
        return table_name in self._tables

    def read(self, table_name: str) -> DataFrame:
        """Read the table as of the last commit."""
        return self._living(
            table_name, self._resolved(table_name, self._tables[table_name].paths)
        )

    def read_for(self, table_name: str, batch_df: DataFrame) -> DataFrame:
        """Read the rows whose owner ID is in ``batch_df``, skipping unrelated Parquet pages."""
        owner_col = self._owners[table_name]
        owners_df = batch_df.select(owner_col).dropna()
        owner_ids = [
            row[0] for row in owners_df.distinct().limit(MAX_LISTED_KEYS + 1).collect()
        ]
        within_limit = len(owner_ids) <= MAX_LISTED_KEYS
        predicate = (
            build_equality_predicate(owner_col, owner_ids)
            if within_limit
            else build_range_predicate(owners_df, owner_col)
        )
        df = self._living(
            table_name,
            self._resolved(table_name, self._tables[table_name].paths, predicate),
        )
        return df if within_limit else semi_join(df, batch_df, [owner_col])

    def with_stored(self, table_name: str, df: DataFrame) -> DataFrame:
        """Union ``df`` (one row per key) with the stored rows for the same keys, ready to merge."""
        if not self.has(table_name):
            return df
        df = checkpoint(df)
        key_cols = self._keys[table_name]
        stored_df = self.read(table_name).filter(in_batch_key_range(df, key_cols))
        return df.unionByName(stored_df.join(df, key_cols, "left_semi"))

    def commit(self, batch_id: int, build_tables: Callable[[], Tables]) -> None:
        """Commit the output of ``build_tables`` as ``batch_id``, unless already committed."""
        if batch_id <= self.last_commit:
            return
        compaction_span = 1
        while batch_id and batch_id % (compaction_span * self._fan_in) == 0:
            compaction_span *= self._fan_in
        compaction_start = self._commit_folder(batch_id - compaction_span + 1)

        changes = dict(build_tables())
        retained_parts = dict(self._tables)
        for name, df in changes.items():
            paths = retained_parts[name].paths if self.has(name) else ()
            if compacted_paths := tuple(
                path for path in paths if path > compaction_start
            ):
                df = self._replacing(name, df, self._resolved(name, compacted_paths))
                retained_parts[name] = replace(
                    retained_parts[name], paths=paths[: -len(compacted_paths)]
                )
            if compacted_paths == paths:
                df = self._living(name, df)
            if name in self._owners:
                owner_col = self._owners[name]
                df = df.hint("rebalance", owner_col).sortWithinPartitions(owner_col)
            if name in self._keys:
                df = df.withColumn("_commit", F.lit(batch_id).cast("long"))
            changes[name] = df
        self._tables = publish(
            self.spark,
            self._commit_folder(batch_id),
            lambda: changes,
            carried=retained_parts.items(),
            parameters={table: ",".join(key) for table, key in self._keys.items()},
        ).tables
        self.last_commit = batch_id

    def once_each(
        self, requests_df: DataFrame, id_col: str, process_batch: BatchProcessor
    ) -> Tables:
        """Process the requests not seen in earlier batches and return the output plus their IDs."""
        if self.has(_APPLIED_REQUESTS_TABLE):
            requests_df = filter_unseen_requests(
                requests_df, self.read(_APPLIED_REQUESTS_TABLE), id_col
            )
        return {
            **process_batch(requests_df),
            _APPLIED_REQUESTS_TABLE: requests_df.select(id_col),
        }

    def apply_unseen(
        self, requests_df: DataFrame, id_col: str, process_batch: BatchProcessor
    ) -> None:
        """Commit the next batch, skipping requests already processed in an earlier batch."""
        self.commit(
            self.last_commit + 1,
            lambda: self.once_each(requests_df, id_col, process_batch),
        )

    def _commit_folder(self, batch_id: int) -> str:
        return f"{self.folder}/{_COMMIT_PREFIX}{batch_id:012d}"

    def _living(self, table_name: str, df: DataFrame) -> DataFrame:
        return df.filter(self._alive.get(table_name, "true"))

    def _resolved(
        self, table_name: str, paths: tuple[str, ...], predicate: str = "true"
    ) -> DataFrame:
        """Read ``paths``, applying upserts. The oldest, largest part is filtered, never ranked."""

        def read_parts(part_paths: tuple[str, ...]) -> DataFrame:
            return (
                replace(self._tables[table_name], paths=part_paths)
                .read(self.spark)
                .filter(predicate)
            )

        if table_name not in self._keys or len(paths) == 1:
            return read_parts(paths).drop("_commit")
        newest_first = Window.partitionBy(self._keys[table_name]).orderBy(
            F.desc("_commit")
        )
        ranked_df = read_parts(paths[1:]).withColumn(
            "_commit", F.row_number().over(newest_first)
        )
        return self._replacing(
            table_name, ranked_df.filter("_commit = 1"), read_parts(paths[:1])
        ).drop("_commit")

    def _replacing(
        self, table_name: str, updates_df: DataFrame, existing_df: DataFrame
    ) -> DataFrame:
        if table_name in self._keys:
            existing_df = existing_df.join(
                updates_df, self._keys[table_name], "left_anti"
            )
        return updates_df.unionByName(existing_df)
