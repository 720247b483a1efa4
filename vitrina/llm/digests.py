"""Compute digests of id lists that may be too large to fit in one row."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.llm.tasks import limit_arrow_batch_size

_BLOCK_BITS = 16


def digest_of_ids(df: DataFrame, key: str, id_col: str) -> DataFrame:
    """Return the ``sha256`` of the distinct, ascending, comma-joined ``id_col`` values per ``key``.

    Ids are sorted and serialised in parallel, in blocks of bounded size. SHA-256 is sequential, so
    each key's blocks are then streamed through the hasher in order.
    """
    joined_ids = F.array_join(
        F.sort_array(F.collect_set(id_col)).cast("array<string>"), ","
    )
    blocks = df.groupBy(key, F.shiftright(id_col, _BLOCK_BITS).alias("block"))
    blocks = blocks.agg(joined_ids.alias("ids"))
    is_last = F.lead("block").over(Window.partitionBy(key).orderBy("block")).isNull()
    blocks = blocks.withColumn("is_last", is_last).sortWithinPartitions(key, "block")
    output_schema = blocks.select(key, F.col("ids").alias("sha256")).schema

    def hash_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = hashlib.sha256()
        for batch in batches:
            digests = []
            for ids, is_last_block in zip(
                batch["ids"].to_pylist(), batch["is_last"].to_pylist()
            ):
                hasher.update(ids.encode() if is_last_block else f"{ids},".encode())
                if is_last_block:
                    digests.append(hasher.hexdigest())
                    hasher = hashlib.sha256()
            keys = batch[key].filter(batch["is_last"])
            yield pa.record_batch(
                [keys, pa.array(digests, pa.string())], output_schema.names
            )

    limit_arrow_batch_size(df.sparkSession)
    return blocks.mapInArrow(hash_blocks, output_schema)
