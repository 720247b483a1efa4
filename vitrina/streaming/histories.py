"""Streaming jobs for employment changes and artwork moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.rules import ACCEPTED, REJECTED, first_failure_code
from vitrina.operators.history import extend_history, flag_back_dated
from vitrina.operators.running import highest
from vitrina.operators.skew import union_by_name
from vitrina.plans.placements.checks import PLACEMENT_ID
from vitrina.plans.placements.moves import apply_moves, validate_moves
from vitrina.plans.placements.ranks import MUSEUM, RANK
from vitrina.plans.views import ROOM_KEY
from vitrina.schema.tables import PLACEMENTS, STINTS
from vitrina.sources.dataset import Dataset
from vitrina.sources.journal import Journal
from vitrina.sources.scratch import checkpoint, output_folder
from vitrina.sources.snapshot import Tables
from vitrina.streaming.feed import read_feed, run_stream

_HISTORY = "history"
_QUARANTINE = "quarantine"
_LAST_ID = "last_placement_id"
# Secondary indexes that map an artwork or a host museum to the tours containing its placements.
_TOUR_INDEXES = {"tours_by_work": "id_obra", "tours_by_host": "id_museo_sala"}


def stream_stint_history(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the employment history from job changes that arrive in ``seq`` order.

    A valid change has an employee id and a start date later than all of that employee's previous
    ones, and closes their latest stint. Invalid changes are quarantined. A batch reads only the
    history of the employees it references, and writes only the stints that it adds or closes.
    """
    db = Dataset(spark, source)
    stint_columns = [
        "seq",
        *STINTS.key[:3],
        "rol_empleado",
        "fecha_inicio",
        "fecha_fin",
    ]
    folder = output_folder(spark, output, "stream_stint_history")
    journal = Journal(
        spark, folder, {_HISTORY: ["seq"]}, owners={_HISTORY: "id_empleado"}
    )
    stored_df = db.stored(STINTS).select(*stint_columns)
    journal.commit(
        0, lambda: {_HISTORY: stored_df, _QUARANTINE: _empty_rejects(stored_df)}
    )
    reject_code = first_failure_code(
        ("required", "id_empleado IS NULL OR fecha_inicio IS NULL"),
        ("start_not_latest", "back_dated"),
    )

    def process_batch(changes_df: DataFrame) -> Tables:
        history_df = checkpoint(journal.read_for(_HISTORY, changes_df))
        flagged_df = flag_back_dated(
            changes_df, history_df, "id_empleado", counts="true"
        )
        validated_df = checkpoint(
            flagged_df.select(*stint_columns, reject_code.alias("reject_code"))
        )
        updated_df = extend_history(
            history_df, validated_df.filter(ACCEPTED), "id_empleado"
        )
        return {
            _HISTORY: _changed_rows(updated_df, history_df, "fecha_fin"),
            _QUARANTINE: validated_df.filter(REJECTED),
        }

    changes_df = read_feed(db, STINTS, files_per_batch).filter("pendiente")
    run_stream(changes_df.select(*stint_columns), journal, process_batch, every)
    return journal.read(_HISTORY)


def stream_placements(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Apply artwork moves that arrive in ``seq`` order, using the ``register_placements`` rules.

    A batch reads only the tours that contain its artworks or use its museums' rooms. It writes new
    placements and those whose end date or rank changed. Returns the history with its ids, rooms,
    end dates and ranks, plus the rejected moves with their reject codes.
    """
    db = Dataset(spark, source)
    journal = Journal(
        spark,
        output_folder(spark, output, "stream_placements"),
        keys={_HISTORY: ["seq"], _LAST_ID: ["column"]},
        owners={_HISTORY: "tour", **_TOUR_INDEXES},
    )

    def build_tables(
        changed_df: DataFrame, added_df: DataFrame, rejected_df: DataFrame, last_id: int
    ) -> Tables:
        indexes = {
            name: _with_tour(added_df).select(index_key, "tour").distinct()
            for name, index_key in _TOUR_INDEXES.items()
        }
        last_id_df = added_df.selectExpr(
            f"'{PLACEMENT_ID}' AS column",
            f"coalesce(max({PLACEMENT_ID}), {last_id}L) AS id",
        )
        return {
            _HISTORY: _with_tour(changed_df),
            _QUARANTINE: rejected_df,
            _LAST_ID: last_id_df,
            **indexes,
        }

    def process_batch(requests_df: DataFrame) -> Tables:
        last_id = highest(journal.read(_LAST_ID), "id")
        tours_df = union_by_name(
            [
                _with_tour(requests_df),
                *(journal.read_for(name, requests_df) for name in _TOUR_INDEXES),
            ]
        )
        history_df = checkpoint(journal.read_for(_HISTORY, tours_df).drop("tour"))
        validated_df = validate_moves(
            requests_df, history_df, db.targets(PLACEMENTS), last_id
        )
        changed_df = _changed_rows(
            apply_moves(validated_df, history_df), history_df, "fecha_fin", RANK
        )
        return build_tables(
            changed_df,
            validated_df.filter(ACCEPTED),
            validated_df.filter(REJECTED),
            last_id,
        )

    stored_df = db.stored(PLACEMENTS)
    journal.commit(
        0,
        lambda: build_tables(
            stored_df, stored_df, _empty_rejects(stored_df), last_id=0
        ),
    )
    run_stream(
        read_feed(db, PLACEMENTS, files_per_batch).filter("pendiente"),
        journal,
        process_batch,
        every,
    )
    derived_columns = [PLACEMENT_ID, "fecha_fin", RANK]
    return union_by_name(
        [journal.read(_HISTORY), journal.read(_QUARANTINE).drop(*derived_columns)]
    ).select(
        "seq",
        "id_obra",
        "reject_code",
        *ROOM_KEY,
        MUSEUM,
        "destacada",
        "fecha_inicio",
        *derived_columns,
    )


def stream_work_locations(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track each artwork's latest reported location across stored and pending placements.

    The report with the latest start date is selected, with ties broken by lowest ``seq``, so a
    back-dated report never replaces a newer one.
    """
    table = "work_locations"
    folder = output_folder(spark, output, "stream_work_locations")
    journal = Journal(spark, folder, {table: ["id_obra"]})
    report = F.struct(
        "seq",
        "fecha_inicio",
        *ROOM_KEY,
        "valor_obra",
        F.isnull("fecha_fin").alias("on_show"),
    )
    sort_key = F.expr("struct(-unix_date(fecha_inicio) AS recency, seq)")
    locations_df = (
        read_feed(Dataset(spark, source), PLACEMENTS, files_per_batch)
        .dropna(subset=["id_obra", "fecha_inicio"])
        .groupBy("id_obra")
        .agg(
            F.min_by(report, sort_key).alias("latest"), F.count("*").alias("n_reports")
        )
        .select("id_obra", "latest.*", "n_reports")
    )
    run_stream(locations_df, journal, lambda changed_df: {table: changed_df}, every)
    return journal.read(table)


def _with_tour(placements_df: DataFrame) -> DataFrame:
    """Add ``tour``, the history's partition key: the collection's museum id, or 0 if null."""
    return placements_df.withColumn("tour", F.coalesce(MUSEUM, F.lit(0)))


def _changed_rows(
    after_df: DataFrame, before_df: DataFrame, *columns: str
) -> DataFrame:
    """Return the rows of ``after_df`` that are new or differ from ``before_df`` in ``columns``."""
    join_key = F.struct("seq", *columns)
    return after_df.join(
        before_df.select(join_key.alias("before")),
        join_key == F.col("before"),
        "left_anti",
    )


def _empty_rejects(stored_df: DataFrame) -> DataFrame:
    return stored_df.limit(0).selectExpr("*", "string(NULL) AS reject_code")
