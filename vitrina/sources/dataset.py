"""The input dataset for every job: a folder of museum tables, read with their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.dates import in_period
from vitrina.operators.reach import prune_by_batch_keys
from vitrina.schema.layouts import LAYOUTS
from vitrina.schema.spec import ForeignKey, Table
from vitrina.schema.tables import ALL_TABLES, SUPPLEMENTARY_TABLES, TABLES
from vitrina.sources import files
from vitrina.sources.journal import filter_unseen_requests
from vitrina.sources.parts import NO_ID, Parts
from vitrina.sources.scratch import estimated_bytes
from vitrina.sources.snapshot import find_snapshot

Source = str | Mapping[str, DataFrame]

# Up to this size, joining a single file in full is cheaper than scanning a batch to prune it.
_SMALL_FILE_BYTES = 8 << 20


class SchemaMismatch(ValueError):
    """Raised when a table's files do not match its declared columns and types."""


class Dataset:
    """The tables in a folder: either a published snapshot or one ``<table>.parquet`` per table.

    Read-only jobs also accept a mapping of table names to DataFrames, such as catalog tables.
    ``inbox`` is an optional second folder of ``<table>.parquet`` files containing new requests.
    With ``verify``, external input files are validated against their schema before being read;
    otherwise Spark fills missing columns with nulls. Missing supplementary tables read as empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        *,
        inbox: str | None = None,
        verify: bool = False,
    ):
        self.spark = spark
        self.folder = (
            None
            if isinstance(source, Mapping)
            else files.resolve_existing_path(spark, source)
        )
        self.inbox = (
            None if inbox is None else files.resolve_existing_path(spark, inbox)
        )
        snapshot = self.folder and find_snapshot(spark, self.folder)
        self._published = snapshot.tables if snapshot else {}
        self._strict = verify
        self._given = {} if self.folder else source
        self._opened: dict[str, DataFrame] = dict(self._given)
        self._arrived: dict[str, DataFrame | None] = {}
        self._measured: dict[str, Parts] = {}
        self._reading_inbox = Lock()

    @property
    def names(self) -> list[str]:
        """Names of the declared tables, plus any published by earlier runs or passed in."""
        return list({**ALL_TABLES, **self._published, **self._given})

    def parts(self, table_name: str) -> Parts:
        """Return the table's storage locations, excluding the inbox."""
        if table_name in self._published:
            return self._published[table_name]
        path = f"{self.folder}/{table_name}.parquet"
        if table_name in SUPPLEMENTARY_TABLES and not (
            self.folder and files.exists(self.spark, path)
        ):
            return Parts(SUPPLEMENTARY_TABLES[table_name].schema, ())
        if self.folder is None:
            raise KeyError(
                f"This job needs the table {table_name}, and its source names no files for it"
            )
        return Parts(ALL_TABLES[table_name].schema, (path,))

    def has(self, table_name: str) -> bool:
        """Return whether the table was provided or written, even if it is empty."""
        if self.folder is None:
            return table_name in self._given
        return table_name in self.names and bool(self.parts(table_name).paths)

    def measured_parts(self, table_name: str) -> Parts:
        """Return the table's parts with their max serial ID, scanning for it if not recorded."""
        parts = self.parts(table_name)
        layout = LAYOUTS.get(table_name)
        if (
            layout
            and layout.serial
            and parts.highest is None
            and table_name not in self._measured
        ):
            self._measured[table_name] = replace(
                parts, highest=_max_stored_id(parts.read(self.spark), table_name)
            )
        return self._measured.get(table_name, parts)

    def last_id(self, table_name: str) -> int:
        """Return the max serial ID among stored rows, or 0 if none. New IDs continue from it."""
        if self.folder is None:
            max_id = _max_stored_id(self.read(table_name), table_name)
        else:
            max_id = self.measured_parts(table_name).highest
        if (inbox_df := self.arrivals(table_name)) is not None:
            max_id = max(max_id, _max_stored_id(inbox_df, table_name))
        return 0 if max_id == NO_ID else max_id

    def arrivals(self, table_name: str) -> DataFrame | None:
        """Return distinct inbox rows with IDs not in the table, or None if there is no inbox file.

        The rows are read on the first call, so later changes to the inbox have no effect.
        """
        with self._reading_inbox:
            if table_name not in self._arrived:
                self._arrived[table_name] = self._new_in_inbox(table_name)
            return self._arrived[table_name]

    def read(self, table_name: str) -> DataFrame:
        """Read the raw table, including stored, pending and duplicate rows."""
        if table_name not in self._opened:
            df = self._checked(table_name, self.parts(table_name))
            inbox_df = self.arrivals(table_name)
            self._opened[table_name] = (
                df if inbox_df is None else df.unionByName(inbox_df)
            )
        return self._opened[table_name]

    def rows(self, table: Table, *columns: str, where: str = "true") -> DataFrame:
        """Return stored rows and pending requests, deduplicating redelivered rows.

        Pass the required ``columns`` to avoid reading the others just for deduplication.
        """
        df = self.read(table.name).filter(where)
        if columns:
            df = df.select(table.row_id, *columns)
        return df.distinct() if table.redelivered else df

    def stored(self, table: Table, *columns: str) -> DataFrame:
        """Return the rows already stored in the database."""
        return self.rows(table, *columns, where=f"NOT {table.is_pending}")

    def stored_in_year(self, table: Table, year: int) -> DataFrame:
        """Return one year's rows from a year-partitioned table, pruning the other partitions."""
        if self.folder is None or self.arrivals(table.name) is not None:
            df = self.stored(table)
        else:
            df = self._checked(table.name, self.parts(table.name).in_year(year))
        return df.filter(in_period(LAYOUTS[table.name].by_year_of, year))

    def pending(self, table: Table, *columns: str) -> DataFrame:
        """Return the requests that are pending validation."""
        return self.rows(table, *columns, where=table.is_pending)

    def targets(
        self, table: Table, batch_df: DataFrame | None = None
    ) -> dict[str, DataFrame]:
        """Return the stored rows of each table referenced by a foreign key of ``table``.

        If ``batch_df`` is given, large tables are pruned of most rows that it does not reference.
        """

        def read_target(fk: ForeignKey) -> DataFrame:
            target_df = self.stored(TABLES[fk.target])
            if batch_df is None or _is_one_small_file(target_df):
                return target_df
            target_to_source = {
                target_col: source_col for source_col, target_col in fk.columns.items()
            }
            join_key = next(
                name for name in LAYOUTS[fk.target].lookups if name in target_to_source
            )
            return prune_by_batch_keys(
                target_df,
                batch_df.select(F.col(target_to_source[join_key]).alias(join_key)),
                join_key,
            )

        return {fk.target: read_target(fk) for fk in table.foreign_keys}

    def _new_in_inbox(self, table_name: str) -> DataFrame | None:
        path = f"{self.inbox}/{table_name}.parquet"
        if not (
            self.inbox and table_name in ALL_TABLES and files.exists(self.spark, path)
        ):
            return None
        table = ALL_TABLES[table_name]
        inbox_df = self._checked(table_name, Parts(table.schema, (path,))).distinct()
        return filter_unseen_requests(
            inbox_df, self.parts(table_name).read(self.spark), *table.identity
        )

    def _checked(self, table_name: str, parts: Parts) -> DataFrame:
        if self._strict and table_name in ALL_TABLES and parts.delivered:
            validate_schema(self.spark, ALL_TABLES[table_name], *parts.delivered)
        return parts.read(self.spark)


def validate_schema(spark: SparkSession, table: Table, *paths: str) -> None:
    """Raise ``SchemaMismatch`` unless the Parquet files match the declared columns and types."""
    actual = dict(spark.read.option("mergeSchema", True).parquet(*paths).dtypes)
    expected = {field.name: field.type.simpleString() for field in table.fields}
    mismatches = [
        f"{name} is {actual.get(name, 'missing')}, declared {expected.get(name, 'nowhere')}"
        for name in {**expected, **actual}
        if actual.get(name) != expected.get(name)
    ]
    if mismatches:
        raise SchemaMismatch(f"{paths[0]}: {'; '.join(mismatches)}")


def _is_one_small_file(df: DataFrame) -> bool:
    return len(df.inputFiles()) == 1 and estimated_bytes(df) <= _SMALL_FILE_BYTES


def _max_stored_id(df: DataFrame, table_name: str) -> int:
    stored_df = df.filter("NOT pendiente") if "pendiente" in df.columns else df
    return stored_df.agg(
        F.coalesce(F.max(LAYOUTS[table_name].serial), F.lit(NO_ID))
    ).collect()[0][0]
