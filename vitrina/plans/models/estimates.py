"""Regression models for artwork value and event attendance, trained on historical stored rows.

Both models predict a log-transformed target because the effects are multiplicative. Labels on or
after the cutoff are set to null before fitting to prevent data leakage.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators.regression import with_estimate
from vitrina.plans.events.calendar import END, START
from vitrina.schema.tables import EVENTS, PLACEMENTS, WORKS
from vitrina.sources.dataset import Dataset, Source
from vitrina.sources.scratch import checkpoint

_DIMENSIONS_PATTERN = r"([0-9]{1,6}(?:[.][0-9]+)?) *x *([0-9]{1,6}(?:[.][0-9]+)?)"
_YEAR_PATTERN = r"(?<![0-9])(1[0-9]|20)[0-9]{2}(?![0-9])"
_WORD_PATTERN = r"[\p{L}\p{N}]+"
_MAX_LOG_ATTENDANCE = 25


def estimate_work_value(
    spark: SparkSession, source: Source, cutoff: date = date(2024, 1, 1)
) -> DataFrame:
    """Estimate the log value of works last valued on or after ``cutoff`` to check their valuations.

    Size, age and valuation date are numeric features with linear effects. Style, the materials
    description, its individual words and the artists are categorical features.
    """
    db = Dataset(spark, source)
    latest_valuations = (
        db.stored(PLACEMENTS)
        .filter("fecha_inicio IS NOT NULL AND valor_obra > 0")
        .groupBy("id_obra")
        .agg(F.expr("max(struct(fecha_inicio, seq, valor_obra)) AS latest"))
        .select(
            "id_obra",
            "latest.*",
            (F.col("latest.fecha_inicio") >= cutoff).alias("recent"),
        )
    )
    dimension_exprs = (
        f"try_cast(regexp_extract(dimensiones, '{_DIMENSIONS_PATTERN}', {n}) AS double)"
        for n in (1, 2)
    )
    works = db.stored(WORKS).join(latest_valuations, "id_obra")
    features = works.selectExpr(
        "id_obra",
        "valor_obra",
        "recent",
        "if(recent, NULL, ln(valor_obra)) AS log_value",
        f"ln({' * '.join(dimension_exprs)}) AS log_area",
        f"try_cast(regexp_substr(fecha_periodo, '{_YEAR_PATTERN}') AS double) AS made",
        "unix_date(fecha_inicio) / 365.25D AS valued",
        "estilo_descripcion AS style",
        "descripcion_materiales_tecnicas AS materials",
        f"array_distinct(regexp_extract_all(lower(materials), r'{_WORD_PATTERN}', 0)) AS material_words",
        "sort_array(array_distinct(array_compact(artistas.id_artista))) AS artists",
    )
    predictions = with_estimate(
        checkpoint(features),
        "log_value",
        numbers=["log_area", "made", "valued"],
        categories=["style", "material_words", "materials", "artists"],
    )
    return predictions.filter("recent").selectExpr(
        "id_obra", "valor_obra", "estimate AS log_estimate"
    )


def predict_event_attendance(
    spark: SparkSession, source: Source, cutoff: date = date(2025, 7, 1)
) -> DataFrame:
    """Predict attendance for events starting on or after ``cutoff``.

    The features are duration, fee, whether the event is a school visit, and museum.
    """
    events = Dataset(spark, source).stored(EVENTS).dropna(subset=[START])
    is_label_excluded = "upcoming OR cantidad_asistentes < 0"
    features = events.withColumn("upcoming", F.col(START) >= cutoff).selectExpr(
        "*",
        f"if({is_label_excluded}, NULL, log1p(cantidad_asistentes)) AS log_attendance",
        f"log1p(datediff({END}, {START})) AS log_days",
        "double(costo_persona) AS fee",
        "double(institucion_educativa IS NOT NULL) AS school_visit",
    )
    predictions = with_estimate(
        features,
        "log_attendance",
        ["log_days", "fee", "school_visit"],
        categories=["id_museo"],
    )
    attendance_sql = (
        f"expm1(least(greatest(estimate, 0), {_MAX_LOG_ATTENDANCE})) AS predicted"
    )
    upcoming = predictions.filter("upcoming")
    return upcoming.selectExpr("seq", "id_museo", "cantidad_asistentes", attendance_sql)
