"""Track and read a table's Parquet files and folders, and write new parts in a given layout."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, replace
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrina.schema.layouts import Layout
from vitrina.sources import files

Merge = Callable[[DataFrame], DataFrame]

FILE_ROWS_CONF = "spark.vitrina.fileRows"
DEFAULT_FILE_ROWS = 1_000_000
ALL_ROWS_PREDICATE = "true"
ATTEMPT_PREFIX = "/attempt-"
# Sentinel for the max ID of a table that has no IDs.
NO_ID = -(2**63)

_ROW_GROUPS_PER_FILE = 8
_YEAR_COLUMN = "anio"
_YEAR_PARTITION_PATTERN = re.compile(
    rf"{ATTEMPT_PREFIX}\w+/\w+\.parquet/{_YEAR_COLUMN}=(-?[0-9]+)"
)


@dataclass(frozen=True)
class Parts:
    """The files and folders of one table, oldest first.

    ``retired`` maps paths to SQL predicates matching logically deleted rows, such as processed
    requests. This avoids rewriting a large file to delete a few rows.
    ``highest`` is the table's max serial ID, if known. ``replaces`` lists the files of an
    earlier snapshot whose stored rows were rewritten into these parts.
    """

    schema: StructType
    paths: tuple[str, ...]
    retired: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    highest: int | None = None
    replaces: tuple[str, ...] = ()

    @property
    def delivered(self) -> list[str]:
        """The paths that are external inputs rather than job outputs."""
        return [path for path in self.paths if ATTEMPT_PREFIX not in path]

    def counts(self, path: str) -> str:
        """Return the SQL predicate that selects the non-deleted rows at ``path``."""
        predicates = (
            f"({predicate}) IS NOT TRUE" for predicate in self.retired.get(path, ())
        )
        return " AND ".join(predicates) or ALL_ROWS_PREDICATE

    def read(self, spark: SparkSession, *extra_exprs: str) -> DataFrame:
        """Read the rows plus any extra SQL expressions, which may reference file ``_metadata``."""
        paths_by_predicate = defaultdict(list)
        for path in self.paths:
            paths_by_predicate[self.counts(path)].append(path)
        dfs = (
            spark.read.load(paths, "parquet", self.schema)
            .selectExpr("*", *extra_exprs)
            .filter(predicate)
            for predicate, paths in (paths_by_predicate or {"false": []}).items()
        )
        return reduce(DataFrame.union, dfs)

    def only(self, path_filter: Callable[[str], bool]) -> Parts:
        """Return a new ``Parts`` with only the paths that match ``path_filter``."""
        retired = {
            path: predicates
            for path, predicates in self.retired.items()
            if path_filter(path)
        }
        return Parts(self.schema, tuple(filter(path_filter, self.paths)), retired)

    def in_year(self, year: int) -> Parts:
        """Prune the partitions of other years, keeping any unpartitioned paths."""
        return self.only(lambda path: partition_year(path) in (year, None))

    def followed_by(self, new_parts: Parts) -> Parts:
        max_ids = [
            parts.highest
            for parts in (self, new_parts)
            if parts.paths or parts.highest is not None
        ]
        max_id = None if None in max_ids else max(max_ids, default=None)
        retired = {**self.retired, **new_parts.retired}
        return replace(
            new_parts,
            paths=self.paths + new_parts.paths,
            retired=retired,
            highest=max_id,
        )

    def without(self, predicate: str, paths: Collection[str] | None = None) -> Parts:
        """Return a copy excluding the rows that match a SQL predicate in ``paths`` (default: all)."""
        affected = set(self.paths if paths is None else paths).intersection(self.paths)
        if predicate == ALL_ROWS_PREDICATE:
            return replace(
                self.only(lambda path: path not in affected), highest=self.highest
            )
        updates = {
            p: tuple(dict.fromkeys([*self.retired.get(p, ()), predicate]))
            for p in affected
        }
        return replace(self, retired={**self.retired, **updates})

    def by_file(self, spark: SparkSession, folders: Collection[str]) -> Parts:
        """Return a copy with ``folders`` expanded into individual file paths."""
        paths, retired, folders = [], {}, set(folders)
        for path in self.paths:
            expanded = [path]
            if path in folders and files.is_folder(spark, path):
                expanded = sorted(
                    map(
                        uri_to_path,
                        Parts(self.schema, (path,)).read(spark).inputFiles(),
                    )
                )
            paths += expanded
            retired |= (
                dict.fromkeys(expanded, self.retired[path])
                if path in self.retired
                else {}
            )
        return replace(self, paths=tuple(paths), retired=retired)

    def naming(self, spark: SparkSession, file_paths: Collection[str]) -> Parts:
        """Return a copy with folders expanded so that each of ``file_paths`` is a separate part."""
        folders = {path.rpartition("/")[0] for path in file_paths}
        return self.by_file(spark, folders.union(self.delivered))

    def pinned(self, spark: SparkSession) -> Parts:
        """Expand external input folders into file paths, so files added later are excluded."""
        return self.by_file(spark, self.delivered)


def diff_parts(spark: SparkSession, old: Parts, new: Parts) -> DataFrame | None:
    """Return added and removed rows, with ``n_rows`` of 1 or -1, or None if the parts match."""
    changed_paths = set(old.paths).symmetric_difference(new.paths)
    versions = [parts.by_file(spark, changed_paths) for parts in (old, new)]
    predicate_maps = [
        {path: parts.counts(path) for path in parts.paths} for parts in versions
    ]
    paths_by_predicates = defaultdict(list)
    for path in predicate_maps[0] | predicate_maps[1]:
        paths_by_predicates[
            tuple(predicates.get(path, "false") for predicates in predicate_maps)
        ].append(path)
    dfs = [
        Parts(new.schema, tuple(paths))
        .read(spark, f"if({in_new}, 1, -1) AS n_rows")
        .filter(f"({in_old}) AND NOT ({in_new}) OR ({in_new}) AND NOT ({in_old})")
        for (in_old, in_new), paths in paths_by_predicates.items()
        if in_old != in_new
    ]
    return reduce(DataFrame.union, dfs) if dfs else None


def partition_year(path: str) -> int | None:
    """Return the year partition value in ``path``, or None if it has none."""
    match = _YEAR_PARTITION_PATTERN.search(path)
    return int(match[1]) if match else None


def uri_to_path(uri: str) -> str:
    """Convert a file URI reported by Spark to the path format used in manifests."""
    return unquote(uri).replace(":///", ":/", 1)


def write_parts(
    df: DataFrame, path: str, layout: Layout | None, merge: Merge | None = None
) -> Parts:
    """Write ``df`` to the new folder ``path``. Each year partition becomes a separate part.

    ``merge`` may combine rows that share the layout's sort key. It is applied after range
    partitioning, so it needs no additional shuffle.
    """
    merge = merge or (lambda x: x)
    spark = df.sparkSession
    parts = Parts(merge(df).schema, (path,))
    if layout is None:
        merge(df).write.parquet(path)
        return parts

    partition_cols = [_YEAR_COLUMN] if layout.by_year_of else []
    if partition_cols:
        df = df.withColumn(_YEAR_COLUMN, F.year(layout.by_year_of))
    num_partitions = [layout.n_ranges] if layout.n_ranges else []
    df = merge(df.repartitionByRange(*num_partitions, *partition_cols, *layout.order))
    observation = Observation()
    if layout.serial:
        is_stored = ~F.col("pendiente") if "pendiente" in df.columns else F.lit(True)
        df = df.observe(
            observation, F.max(F.when(is_stored, F.col(layout.serial))).alias("highest")
        )
    writer = df.sortWithinPartitions(*partition_cols, *layout.order).write.partitionBy(
        partition_cols
    )
    writer.options(**_parquet_options(spark, layout)).parquet(path)

    if partition_cols:
        year_folders = sorted(
            name
            for name in files.children(spark, path)
            if name.startswith(_YEAR_COLUMN)
        )
        parts = replace(parts, paths=tuple(f"{path}/{name}" for name in year_folders))
    if layout.serial:
        max_id = observation.get.get("highest")
        parts = replace(parts, highest=NO_ID if max_id is None else max_id)
    return parts


def _parquet_options(spark: SparkSession, layout: Layout) -> dict[str, int | bool]:
    rows_per_file = layout.file_rows or int(
        spark.conf.get(FILE_ROWS_CONF, str(DEFAULT_FILE_ROWS))
    )
    rows_per_group = rows_per_file // _ROW_GROUPS_PER_FILE + 1
    options = {
        "maxRecordsPerFile": rows_per_file,
        "parquet.block.row.count.limit": rows_per_group,
    }
    for column in layout.searched:
        options[f"parquet.bloom.filter.enabled#{column}"] = True
        options[f"parquet.bloom.filter.expected.ndv#{column}"] = rows_per_group
    return options
