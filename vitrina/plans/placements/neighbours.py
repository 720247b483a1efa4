"""Find artists whose works were exhibited in the same room at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.operators.skew import skew_join, max_compared_rows, max_group_rows
from vitrina.operators.spans import (
    OPEN_END,
    merge_spans,
    get_max_cell_level,
    explode_containing_cells,
    explode_covering_cells,
)
from vitrina.plans.views import ROOM_KEY, artist_links
from vitrina.schema.tables import PLACEMENTS, WORKS
from vitrina.sources.dataset import Dataset, Source
from vitrina.sources.scratch import checkpoint, checkpoint_with_count

_ARTIST_PAIR_KEY = ["artista_a", "artista_b"]
_INTERVAL_COLUMNS = ["artist", "joint_work", "first", "last"]


def co_exhibited_artists(spark: SparkSession, source: Source) -> DataFrame:
    """Return pairs of artists with distinct works exhibited together in at least two rooms.

    In a large room (one with many intervals), an interval is compared only with those active at its
    start, and is skipped if the room is its artist's largest. This loses no pairs: of two rooms in
    which a pair overlaps, the smaller is neither artist's largest. The skipped intervals are then
    checked only for the pairs already found.
    """
    intervals = _artist_room_intervals(Dataset(spark, source))
    is_large_room = f"load > {max_compared_rows(spark)}"
    room_stats = intervals.groupBy(*ROOM_KEY).agg(
        F.count("*").alias("load"), F.max("first").alias("horizon")
    )
    room_stats, n_large_rooms = checkpoint_with_count(room_stats, is_large_room)
    intervals = skew_join(intervals, room_stats, ROOM_KEY, "inner")
    overlaps = (
        _overlaps_with_room_pruning(intervals, is_large_room)
        if n_large_rooms
        else _overlaps_in_small_rooms(intervals)
    )
    return (
        _first_overlap_per_room(overlaps)
        .groupBy(*_ARTIST_PAIR_KEY, "id_museo_sala")
        .agg(F.count("*").alias("n_salas"), F.min("day").alias("day"))
        .groupBy(*_ARTIST_PAIR_KEY)
        .agg(
            F.sum("n_salas").alias("n_salas"),
            F.count("*").alias("n_museos"),
            F.date_from_unix_date(F.min("day")).alias("first_day"),
        )
        .filter("n_salas >= 2")
    )


def _artist_room_intervals(db: Dataset) -> DataFrame:
    """Return the merged date intervals during which each artist was exhibited in each room.

    Joint works are grouped separately by their id in ``joint_work``, because sharing a work does
    not count as being co-exhibited.
    """
    joint_work = F.expr(
        "if(size(array_distinct(artistas.id_artista)) > 1, id_obra, NULL)"
    )
    work_artists = artist_links(
        db.stored(WORKS).withColumn("joint_work", joint_work), "joint_work"
    )
    artist_placements = (
        db.stored(PLACEMENTS).dropna(subset=ROOM_KEY).join(work_artists, "id_obra")
    )
    intervals = artist_placements.selectExpr(
        *ROOM_KEY,
        "id_artista AS artist",
        "joint_work",
        "unix_date(fecha_inicio) AS first",
        f"coalesce(unix_date(fecha_fin) - 1, {OPEN_END}) AS last",
    )
    merged = merge_spans(
        intervals.filter("first <= last"), [*ROOM_KEY, "artist", "joint_work"]
    )
    return checkpoint(merged.select(*ROOM_KEY, *_INTERVAL_COLUMNS))


def _overlaps_in_small_rooms(intervals: DataFrame) -> DataFrame:
    return _filter_overlapping_pairs(
        skew_join(
            intervals,
            _alias_as_other(intervals),
            ROOM_KEY,
            "inner",
            where="other_first <= first",
        )
    )


def _overlaps_in_large_rooms(intervals: DataFrame) -> DataFrame:
    """Join each interval's start to the intervals that contain it.

    Intervals, including open ones, are clipped to the room's latest start. Only cells that produce
    too many pairs for one task are salted.
    """
    intervals = intervals.withColumn(
        "last", F.least("last", F.greatest("first", "horizon"))
    )
    max_level = get_max_cell_level(intervals)
    cell_key = [*ROOM_KEY, "cell"]
    start_cells = explode_containing_cells(intervals, "first", max_level)
    covering_cells = explode_covering_cells(intervals, "first", "last", max_level)
    join_sides = start_cells.selectExpr(*cell_key, "true AS starts").union(
        covering_cells.selectExpr(*cell_key, "false")
    )
    n_pairs = F.count_if("starts").cast("double") * F.count_if(~F.col("starts"))
    salt_counts = join_sides.groupBy(*cell_key).agg(
        F.ceil(n_pairs / max_group_rows(intervals.sparkSession)).alias("salts")
    )
    salt_counts = checkpoint(salt_counts.filter("salts > 0"))
    start_cells = skew_join(start_cells, salt_counts, cell_key, "inner").selectExpr(
        "*", "pmod(xxhash64(artist, first), salts) AS salt"
    )
    covering_cells = skew_join(
        covering_cells, salt_counts, cell_key, "inner"
    ).selectExpr("*", "explode(sequence(0L, salts - 1)) AS salt")
    return _filter_overlapping_pairs(
        skew_join(
            start_cells,
            _alias_as_other(covering_cells, "cell", "salt"),
            [*cell_key, "salt"],
            "inner",
        )
    )


def _first_overlap_per_room(overlaps: DataFrame) -> DataFrame:
    return overlaps.groupBy(*_ARTIST_PAIR_KEY, *ROOM_KEY).agg(F.min("day").alias("day"))


def _overlaps_with_room_pruning(intervals: DataFrame, is_large_room: str) -> DataFrame:
    """Return all overlaps of the artist pairs that overlap outside their pruned rooms.

    An artist's pruned room is the largest of their rooms that match ``is_large_room``.
    """
    intervals = checkpoint(
        intervals.filter(f"NOT {is_large_room}").unionByName(
            _flatten_intervals(intervals.filter(is_large_room))
        )
    )
    room_sort_key = F.struct("load", *ROOM_KEY)
    largest_rooms = (
        intervals.filter(is_large_room)
        .groupBy("artist")
        .agg(F.max(room_sort_key).alias("busiest"))
    )
    intervals = skew_join(intervals, largest_rooms, ["artist"])
    intervals = checkpoint(
        intervals.withColumn("busiest", room_sort_key.eqNullSafe(F.col("busiest")))
    )

    small_room_overlaps = _overlaps_in_small_rooms(
        intervals.filter(f"NOT {is_large_room}")
    )
    large_room_overlaps = _overlaps_in_large_rooms(
        intervals.filter(f"{is_large_room} AND NOT busiest")
    )
    overlaps = checkpoint(
        _first_overlap_per_room(small_room_overlaps.unionByName(large_room_overlaps))
    )
    artist_pairs = overlaps.selectExpr(
        "stack(2, artista_a, artista_b, artista_b, artista_a) AS (artist, other_artist)"
    )
    probes = skew_join(
        artist_pairs.distinct(), intervals.filter("busiest"), ["artist"], "inner"
    )
    candidate_pairs = skew_join(
        probes,
        _alias_as_other(intervals.filter(is_large_room)),
        ["other_artist", *ROOM_KEY],
        "inner",
    )
    return overlaps.unionByName(_filter_overlapping_pairs(candidate_pairs))


def _flatten_intervals(intervals: DataFrame) -> DataFrame:
    """Make each artist's intervals in a room disjoint, bounding their count by the number of days.

    A joint work matters only while it is the artist's only work in the room. A running count detects
    this and a running XOR of ids identifies the work. Solo works count twice, so a count of 1 always
    means a single joint work.
    """
    weight = "if(joint_work IS NULL, 2, 1)"
    partition_columns = [*ROOM_KEY, "load", "horizon", "artist"]
    day_window = Window.partitionBy(*partition_columns).orderBy("first")
    changes_expr = f"stack(2, first, {weight}, last + 1, -{weight}) AS (first, change)"
    return (
        intervals.selectExpr(*partition_columns, "joint_work", changes_expr)
        .groupBy(*partition_columns, "first")
        .agg(F.sum("change").alias("change"), F.bit_xor("joint_work").alias("works"))
        .withColumns(
            {
                "n": F.sum("change").over(day_window),
                "works": F.bit_xor("works").over(day_window),
            }
        )
        .withColumn(
            "state",
            F.expr("struct(n > 0 AS hung, if(n = 1, works, NULL) AS joint_work)"),
        )
        .withColumn("unchanged", F.lag("state").over(day_window) == F.col("state"))
        .filter("unchanged IS NOT TRUE")
        .select(
            *partition_columns,
            "state.*",
            "first",
            (F.lead("first").over(day_window) - 1).alias("last"),
        )
        .filter("hung")
        .drop("hung")
    )


def _alias_as_other(intervals: DataFrame, *extra_keys: str) -> DataFrame:
    return intervals.selectExpr(
        *ROOM_KEY,
        *extra_keys,
        *(f"{name} AS other_{name}" for name in _INTERVAL_COLUMNS),
    )


def _filter_overlapping_pairs(pairs: DataFrame) -> DataFrame:
    overlap_condition = """artist <> other_artist AND (joint_work = other_joint_work) IS NOT TRUE
        AND first <= other_last AND other_first <= last"""
    return pairs.filter(overlap_condition).selectExpr(
        "least(artist, other_artist) AS artista_a",
        "greatest(artist, other_artist) AS artista_b",
        *ROOM_KEY,
        "greatest(first, other_first) AS day",
    )
