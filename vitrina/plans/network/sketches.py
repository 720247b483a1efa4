"""Approximate aggregates using fixed-size sketches, which are merged before any shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.dates import iso_weekday, seconds_of_day
from vitrina.plans.views import artist_links, active_placements
from vitrina.schema.tables import MUSEUMS, PLACEMENTS, TICKET_REQUESTS, WORKS
from vitrina.sources.dataset import Dataset, Source
from vitrina.sources.scratch import output_folder
from vitrina.sources.snapshot import Tables, publish

# Sized for rank errors under 0.001 (KLL) and 0.002 (percentile), and a 0.8% standard error (HLL).
_KLL_SIZE = 4096
_PERCENTILE_ACCURACY = 500
_HLL_LOG_SIZE = 14

_ARTIST_SKETCHES = "artist_sketches"


def approx_value_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the p50, p90 and p99 value of displayed works per country and work type.

    Values are sketched as integer cents, so each quantile exactly matches a value in the data.
    """
    db = Dataset(spark, source)
    countries = db.stored(MUSEUMS).selectExpr("id_museo AS id_museo_sala", "pais")
    sketch_sql = f"kll_sketch_agg_bigint(bigint(valor_obra * 100), {_KLL_SIZE})"
    quantile_exprs = [
        f"CAST(kll_sketch_get_quantile_bigint(cents, {p / 100}D) * 0.01 AS decimal(18,2)) AS p{p}"
        for p in (50, 90, 99)
    ]
    return (
        active_placements(db)
        .filter("valor_obra IS NOT NULL")
        .join(db.stored(WORKS), "id_obra")
        .join(countries, "id_museo_sala")
        .groupBy("pais", "tipo_obra")
        .agg(F.count("*").alias("n"), F.expr(sketch_sql).alias("cents"))
        .selectExpr("pais", "tipo_obra", "n", *quantile_exprs)
    )


def approx_arrival_times(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate p10, p50 and p90 request times per museum and weekday, in seconds since midnight."""
    requests = Dataset(spark, source).pending(
        TICKET_REQUESTS, "id_museo", "fecha_hora_ticket"
    )
    percentiles = F.percentile_approx(
        seconds_of_day("fecha_hora_ticket"), [0.1, 0.5, 0.9], _PERCENTILE_ACCURACY
    )
    return (
        requests.dropna()
        .groupBy("id_museo", iso_weekday("fecha_hora_ticket").alias("dia"))
        .agg(F.count("*").alias("n"), percentiles.alias("times"))
        .selectExpr(
            "id_museo",
            "dia",
            "n",
            "times[0] AS p10",
            "times[1] AS p50",
            "times[2] AS p90",
        )
    )


def approx_distinct_artists(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Estimate the number of distinct artists exhibited per museum, per country and overall.

    One HyperLogLog sketch per museum is written to ``artist_sketches``. Rollup levels are unions of
    these sketches, and downstream consumers can union them for any other grouping of museums.
    """
    db = Dataset(spark, source)

    def build_sketches() -> Tables:
        sketches = (
            db.stored(PLACEMENTS)
            .join(artist_links(db.stored(WORKS)), "id_obra")
            .groupBy(F.col("id_museo_sala").alias("id_museo"))
            .agg(F.hll_sketch_agg("id_artista", _HLL_LOG_SIZE).alias("artists"))
        )
        countries = db.stored(MUSEUMS).select("id_museo", "pais")
        return {_ARTIST_SKETCHES: countries.join(sketches, "id_museo")}

    folder = output_folder(spark, output, "approx_distinct_artists")
    snapshot = publish(spark, folder, build_sketches, parameters={"source": db.folder})
    return (
        snapshot.read(_ARTIST_SKETCHES)
        .rollup("pais", "id_museo")
        .agg(
            F.expr("decode(grouping_id(), 0, 'museo', 1, 'pais', 'total') AS level"),
            F.hll_sketch_estimate(F.hll_union_agg("artists")).alias("n_artistas"),
        )
        .select("level", "pais", "id_museo", "n_artistas")
    )
