"""Tests for schema enforcement, snapshot publishing, journals and CSV I/O."""

import random
from datetime import date, datetime
from decimal import Decimal
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support.tables import (
    assert_same_rows,
    read_tables,
    records,
    count_scanned_rows,
    write_tables,
)
from vitrina import jobs
from vitrina.plans.quality.raw_tables import conform_text
from vitrina.schema.relational import RELATIONAL_TABLES
from vitrina.sources import files
from vitrina.sources.dataset import Dataset, SchemaMismatch
from vitrina.sources.delimited import read_csv, write_csv
from vitrina.sources.journal import Journal
from vitrina.sources.scratch import (
    CHECKPOINT_DIR_CONF,
    checkpoint_with_count,
    scratch_tables,
    shared_folder,
)
from vitrina.sources.snapshot import find_snapshot, publish


def test_read_raises_on_schema_mismatch(spark, tmp_path):
    columns = {"id_museo": ["1"], "id_ticket": [1], "surprise": [0]}
    pq.write_table(pa.table(columns), tmp_path / "ticket.parquet")
    with pytest.raises(
        SchemaMismatch, match="id_museo is string.*precio is missing.*surprise"
    ):
        Dataset(spark, tmp_path, verify=True).read("ticket")


def test_report_accepts_dataframes_as_source(spark, folder_of):
    db = Dataset(spark, folder_of("sf0.001"))
    tables = {name: db.read(name) for name in ("ticket", "museo")}
    expected = records(jobs.ticket_revenue(spark, db.folder))
    assert_same_rows(records(jobs.ticket_revenue(spark, tables)), expected)
    with pytest.raises(KeyError, match="evento"):
        jobs.annual_visits(spark, tables)


def test_cluster_requires_checkpoint_dir():
    def stub_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        shared_folder(stub_session({CHECKPOINT_DIR_CONF: "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        shared_folder(stub_session({}))


def test_size_estimates_stay_bounded_across_iterative_joins(spark):
    df = spark.range(10)
    for _ in range(10):
        df, count = checkpoint_with_count(df.join(df, "id").join(df, "id"))
        assert count == 10
        assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 10**101


def test_snapshot_appends_without_copying_and_is_relocatable(spark, tmp_path):
    first = publish(spark, tmp_path / "first", lambda: {"numbers": spark.range(2)})
    appends = {"numbers": spark.range(2, 3)}
    publish(spark, tmp_path / "second", lambda: appends, carried=first.tables.items())
    moved = find_snapshot(spark, (tmp_path / "second").rename(tmp_path / "moved"))
    assert sorted(moved.read("numbers").collect()) == [(0,), (1,), (2,)]
    assert first.read("numbers").count() == 2


def test_journal_upserts_keyed_tables_appends_unkeyed_and_compacts(spark, tmp_path):
    def open_journal():
        return Journal(spark, tmp_path, {"latest": ["id"]}, fan_in=2)

    for batch_id in (0, 1, 1, 2, 3, 4, 5):
        batch = spark.range(batch_id, batch_id + 2).selectExpr(
            "id", f"{batch_id} AS batch"
        )
        open_journal().commit(batch_id, lambda df=batch: {"latest": df, "log": df})

    assert sorted(open_journal().read("latest").collect()) == [
        (key, min(key, 5)) for key in range(7)
    ]
    assert open_journal().read("log").count() == 12
    for name in ("latest", "log"):
        assert (
            len(
                {
                    file.rsplit("/", 1)[0]
                    for file in open_journal().read(name).inputFiles()
                }
            )
            == 3
        )


def test_journal_prunes_scan_when_filtering_by_owner(spark, tmp_path):
    journal = Journal(spark, tmp_path, {"history": ["id"]}, owners={"history": "owner"})
    history = spark.range(1_000_000).selectExpr(
        "id", "id % 50000 AS owner", "0 AS version"
    )
    journal.commit(0, lambda: {"history": history})
    journal.commit(
        1, lambda: {"history": history.filter("id < 9").withColumn("version", F.lit(1))}
    )

    actual_df = journal.read_for(
        "history", spark.createDataFrame([(7,), (49_000,)], "owner long")
    )
    assert sorted(actual_df.collect())[:3] == [
        (7, 7, 1),
        (49_000, 49_000, 0),
        (50_007, 7, 0),
    ]
    assert 40 <= count_scanned_rows(actual_df) < 100_000
    assert (
        journal.read_for("history", history.filter("id < 2000 AND id % 2 = 0")).count()
        == 20_000
    )

    two_ranges_df = journal.read_for(
        "history", history.filter("owner < 400 OR owner >= 49600")
    )
    assert (
        len(two_ranges_df.collect()) == 16_000
        and count_scanned_rows(two_ranges_df) < 400_000
    )


def test_tombstones_mask_older_rows_until_full_compaction_drops_both(spark, tmp_path):
    journal = Journal(
        spark, tmp_path, {"counts": ["id"]}, fan_in=4, alive={"counts": "n > 0"}
    )
    for batch_id, (key, n) in enumerate([(1, 5), (2, 5), (1, 0), (3, 5)], 1):
        batch = spark.createDataFrame([(key, n)], "id long, n long")
        journal.commit(batch_id, lambda df=batch: {"counts": df})
        assert ((1, 5) in journal.read("counts").collect()) == (batch_id < 3)
    assert spark.read.parquet(*journal.read("counts").inputFiles()).count() == 2


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark, "trial") as save:
        (path,) = save(spark.range(3, numPartitions=1)).inputFiles()
        assert files.exists(spark, path)
    assert not files.exists(spark, path) and files.exists(spark, shared_folder(spark))


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(0)

    # Fuzz with characters that a CSV reader might mistake for syntax.
    def random_text():
        length = rng.randint(-1, 5)
        return (
            None
            if length < 0
            else "".join(rng.choices("\"'\\,\n\r\t #\0\ufeffNé😀", k=length))
        )

    rows = [(str(row_id), random_text(), random_text()) for row_id in range(5000)]
    write_csv(
        spark.createDataFrame(rows, "id string, a string, b string"), tmp_path / "files"
    )
    actual = read_csv(spark, tmp_path / "files", ["id", "a", "b"]).collect()
    assert sorted(actual, key=lambda row: int(row.id)) == [(*row, None) for row in rows]


def test_invalid_catalogue_rows_are_flagged_not_rejected(spark, tmp_path):
    periods = [" +17 ", "1.5", None, "1901"]
    titles = ["", None, ' a,"b"\n', "x" * 251]
    works = [
        {
            "id_obra": index,
            "nombre_obra": title,
            "fecha_periodo": period,
            "pendiente": index > 1,
        }
        for index, (title, period) in enumerate(zip(titles, periods))
    ]
    exported = jobs.export_work_files(spark, write_tables(tmp_path, obra=works))
    assert sorted(
        jobs.load_work_files(spark, exported, tmp_path / "loaded").collect()
    ) == [
        (0, titles[0], None, 17, False, None),
        (1, titles[1], None, None, False, "bad_type"),
        (2, titles[2], None, None, True, None),
        (3, titles[3], None, 1901, True, "too_long"),
    ]
    flagged_df = find_snapshot(spark, tmp_path / "loaded").read("flagged")
    assert dict(flagged_df.select("fecha_periodo", "flag").collect()) == {
        "1.5": "bad_type",
        "1901": "too_long",
    }


def test_raw_values_are_cast_losslessly_or_quarantined(spark, tmp_path):
    # Synthetic dump in which every data row after the first two is deliberately invalid.
    lines = [
        "id_museo,fecha_inicio,precio,tipo_ticket,fecha_fin",
        "1,2026-03-08 02:30:00,7.50,adulto,2026-4-1",
        "2, 2026-01-01 ,7,niño,",
        "3.5,2026-01-01,7,adulto,",
        "4,2026-01-01,7.505,adulto,",
        "5,2026-01-01,7,adulto,2026",
        "6,2026-01-01 10:00:00Z,7,adulto,",
        "7,2026-01-01,7,adulto con descuento,",
        "8,2026-01-01,7",
        "9,2026-01-01,7,adulto,,extra",
    ]
    dump = tmp_path / "prices.csv"
    dump.write_text("\n".join(lines) + "\n", encoding="utf-8")
    loaded_df = jobs.load_table(spark, dump, "tipo_ticket_historico", tmp_path / "out")
    assert sorted(loaded_df.collect()) == [
        (1, datetime(2026, 3, 8, 2, 30), Decimal("7.50"), "adulto", date(2026, 4, 1)),
        (2, datetime(2026, 1, 1), Decimal("7.00"), "niño", None),
    ]
    quarantine = find_snapshot(spark, tmp_path / "out").read("quarantine")
    assert dict(quarantine.select("id_museo", "reject_code").collect()) == {
        **dict.fromkeys(["3.5", "4", "5", "6"], "bad_type"),
        "7": "too_long",
        "8": "malformed",
        "9": "malformed",
    }


def test_opening_hours_parse_from_time_strings_or_microseconds(spark):
    times = [
        ("09:30:00", "24:00:00"),
        ("5", "00:00:00.5"),
        ("9h", "25:00:00"),
        ("09:61:00", None),
    ]
    schema = "id_museo string, dia string, hora_apertura string, hora_cierre string"
    raw_df = spark.createDataFrame([("1", "1", *pair) for pair in times], schema)
    typed_df = conform_text(raw_df, "horario").select(
        "hora_apertura", "hora_cierre", "reject_code"
    )
    assert typed_df.collect() == [
        (34_200_000_000, 86_400_000_000, None),
        (5, 500_000, None),
        (None, None, "bad_type"),
        (None, None, "bad_type"),
    ]


class TestRelationalDatabase:
    @pytest.fixture(scope="class")
    @staticmethod
    def database(spark, folder_of, tmp_path_factory):
        folder = tmp_path_factory.mktemp("database")
        jobs.build_database(spark, folder_of("messy-1"), folder)
        snapshot = find_snapshot(spark, folder)
        return {
            name: spark.read.parquet(*parts.paths)
            for name, parts in snapshot.tables.items()
        }

    def test_files_have_the_declared_columns_and_types(self, database):
        assert len(RELATIONAL_TABLES) == 26
        assert {name: df.schema for name, df in database.items()} == {
            name: RELATIONAL_TABLES[name].schema for name in database
        }

    def test_museums_keep_their_city_and_country(self, database, folder_of):
        places = {row.id_lugar: row for row in database["lugar"].collect()}
        cities = {
            row.id_museo: places[row.id_lugar] for row in database["museo"].collect()
        }
        for museum in read_tables(folder_of("messy-1"))["museo"]:
            city = cities[museum["id_museo"]]
            country = places.get(city.id_jerarquia)
            assert (city.nombre_lugar, city.tipo) == (museum["ciudad"], "ciudad")
            assert (country and country[1:]) == (
                museum["pais"] and (museum["pais"], "pais", None)
            )
