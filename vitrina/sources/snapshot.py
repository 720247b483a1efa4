"""Atomic publishing of multiple Parquet tables.

Each attempt writes to its own folder. A small manifest, written last, lists the folders that make
up each table. Readers resolve tables through the manifest, so they never see partial output from a
failed attempt, and nothing is ever overwritten or deleted. A manifest may reference folders from
earlier snapshots, which allows appending to a large table without copying it.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vitrina.schema.layouts import Layout
from vitrina.sources import files
from vitrina.sources.parallel import map_concurrently
from vitrina.sources.parts import (
    ATTEMPT_PREFIX,
    ALL_ROWS_PREDICATE,
    Merge,
    Parts,
    write_parts,
)

MANIFEST = "_manifest.json"

Tables = Mapping[str, DataFrame]

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Revision:
    """Rows to write, and the files of an earlier snapshot whose stored rows they replace.

    ``merge`` is passed through to ``write_parts``.
    """

    rows: DataFrame
    replaces: tuple[str, ...] = ()
    merge: Merge | None = None


@dataclass(frozen=True)
class Snapshot:
    """A published set of tables, with the parameters of the run that produced it."""

    spark: SparkSession
    tables: Mapping[str, Parts]
    parameters: Mapping[str, str]

    def read(self, name: str) -> DataFrame:
        return self.tables[name].read(self.spark)


def find_snapshot(spark: SparkSession, folder: str) -> Snapshot | None:
    """Return the snapshot published in ``folder``, or None if there is no manifest."""
    if not files.exists(spark, f"{folder}/{MANIFEST}"):
        return None
    folder = files.qualify_path(spark, folder)
    manifest = json.loads(files.read_text(spark, f"{folder}/{MANIFEST}"))

    def resolve_path(path: str) -> str:
        return path if ":/" in path else f"{folder}/{path}"

    tables = {
        name: Parts(
            StructType.fromJson(table["schema"]),
            tuple(map(resolve_path, table["paths"])),
            {
                resolve_path(path): tuple(predicates)
                for path, predicates in table.get("retired", {}).items()
            },
            table.get("highest"),
            tuple(table.get("replaces", ())),
        )
        for name, table in manifest["tables"].items()
    }
    return Snapshot(spark, tables, manifest["parameters"])


def publish(
    spark: SparkSession,
    folder: str,
    build_tables: Callable[[], Mapping[str, DataFrame | Revision]],
    *,
    carried: Iterable[tuple[str, Parts]] = (),
    parameters: Mapping[str, str] | None = None,
    layouts: Mapping[str, Layout] | None = None,
) -> Snapshot:
    """Write the tables returned by ``build_tables`` and publish them atomically.

    ``carried`` lists existing parts to include in the snapshot. New rows are appended to the parts
    of the same table, excluding any files that a revision replaces. Tables with no entry in
    ``layouts`` are written as is.

    Publishing is idempotent: if ``folder`` already holds a snapshot, it is returned without calling
    ``build_tables``. Raises ``ValueError`` if that snapshot has different ``parameters``.
    """
    parameters = dict(parameters or {})
    existing_snapshot = find_snapshot(spark, folder)
    if existing_snapshot is not None:
        if existing_snapshot.parameters != parameters:
            raise ValueError(
                f"{folder} holds the result of a run with {existing_snapshot.parameters}, not {parameters}"
            )
        _log.info("%s is already published and is not written again", folder)
        return existing_snapshot

    folder = files.qualify_path(spark, folder)
    attempt_folder = f"{folder}{ATTEMPT_PREFIX}{uuid.uuid4().hex}"

    def write_table(table: tuple[str, DataFrame | Revision]) -> tuple[str, Parts]:
        name, content = table
        revision = content if isinstance(content, Revision) else Revision(content)
        path = f"{attempt_folder}/{name}.parquet"
        layout = (layouts or {}).get(name)
        parts = write_parts(revision.rows, path, layout, revision.merge)
        return name, replace(parts, replaces=revision.replaces)

    tables: dict[str, Parts] = {}
    for name, parts in [
        *carried,
        *map_concurrently(spark, write_table, build_tables().items()),
    ]:
        existing_parts = tables.get(name, Parts(parts.schema, ()))
        if parts.replaces:
            existing_parts = existing_parts.naming(spark, parts.replaces).without(
                ALL_ROWS_PREDICATE, parts.replaces
            )
        tables[name] = existing_parts.followed_by(parts.pinned(spark))

    table_entries = {
        name: {
            "paths": [path.removeprefix(f"{folder}/") for path in parts.paths],
            "retired": {
                path.removeprefix(f"{folder}/"): predicates
                for path, predicates in parts.retired.items()
            },
            "highest": parts.highest,
            "replaces": parts.replaces,
            "schema": parts.schema.jsonValue(),
        }
        for name, parts in tables.items()
    }
    manifest = json.dumps({"parameters": parameters, "tables": table_entries}, indent=1)
    files.create_text(spark, f"{folder}/{MANIFEST}", manifest)
    _log.info("Published %s in %s", ", ".join(tables), folder)
    return Snapshot(spark, tables, parameters)
