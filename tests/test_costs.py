"""Test that small batches and lookups on a large snapshot limit reads, shuffles and writes."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support.tables import (
    assert_same_rows,
    number_rows,
    records,
    capture_row_metrics,
    write_table,
)
from vitrina import jobs
from vitrina.operators.reach import build_range_predicate, split_by_batch_keys, without
from vitrina.schema.tables import ALL_TABLES, EMPLOYEES, PLACEMENTS, ROOM_LINKS, STINTS
from vitrina.sources.dataset import Dataset
from vitrina.sources.parts import FILE_ROWS_CONF
from vitrina.sources.snapshot import publish

N_ROWS = 100_000
N_MUSEUMS = 200
ROWS_PER_FILE = 2_500
SMALL_ROW_LIMIT = N_ROWS / 5
FIRST_DAY = date(2020, 1, 1)
NEW_DAY = date(2026, 3, 2)

# Row n of a large table belongs to museum n % 200, which has one unit, room and collection.
HOME = f"id % {N_MUSEUMS}"
HALF = f"id % {N_ROWS // 2}"
DATE_RANGE_EXPRS = {
    "fecha_inicio": f"date_add(DATE '{FIRST_DAY}', int(id DIV {N_ROWS // 2}))",
    "fecha_fin": f"if(id < {N_ROWS // 2}, DATE '2020-01-02', NULL)",
}
LOCATION_COLUMNS = [
    name
    for name in PLACEMENTS.columns
    if name.startswith(("id_mus", "id_est", "id_sa", "id_col"))
]
SMALL_TABLES = {
    "museo": {
        "id_museo": "id",
        "horario": "array((1, 0, 86400000000))",
        "tarifas": "array((TIMESTAMP_NTZ '2020-01-01', 5, 'adulto', date(NULL)))",
    },
    "estructura": {
        "id_museo": "id",
        "id_estructura": "id",
        "clase": "'organizacional'",
    },
    "sala_exposicion": dict.fromkeys(
        ["id_museo", "id_estructura_fisica", "id_sala"], "id"
    ),
    "coleccion_permanente": dict.fromkeys(
        ["id_museo", "id_estructura_org", "id_coleccion"], "id"
    ),
}
LARGE_TABLES = {
    "ticket": {
        "id_museo": HOME,
        "id_ticket": "id",
        "precio": "5",
        "fecha_hora_ticket": "make_date(2016 + int(id % 10), 1, 1)",
    },
    "obra": {
        "id_obra": "id",
        "nombre_obra": "md5(string(id))",
        "artistas": "array((id % 30011, '', '', date(NULL), '', date(NULL), ''))",
    },
    "empleado_profesional": {"id_empleado_prof": "id", "doc_identidad": "xxhash64(id)"},
    STINTS.name: {
        **{
            "seq": "id",
            "id_empleado": HALF,
            "id_museo": HOME,
            "id_estructura_org": HOME,
        },
        **DATE_RANGE_EXPRS,
    },
    PLACEMENTS.name: {
        **{
            "seq": "id",
            "id_historico_obra_movimiento": "id",
            "id_obra": HALF,
            "id_empleado": HOME,
        },
        **{
            "orden_recomendado": f"id DIV {N_MUSEUMS} + 1",
            **dict.fromkeys(LOCATION_COLUMNS, HOME),
        },
        **DATE_RANGE_EXPRS,
    },
    ROOM_LINKS.name: {
        **dict.fromkeys(ROOM_LINKS.key, HOME),
        "seq": "id",
        "id_sala": "id",
        "orden_recorrido": "1",
    },
}


@pytest.fixture(scope="module")
def session(spark):
    """Create a session with small output files and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set(FILE_ROWS_CONF, ROWS_PER_FILE)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(scope="module")
def delivered(session, tmp_path_factory):
    folder = tmp_path_factory.mktemp("large")
    for name, table in ALL_TABLES.items():
        n_rows = N_ROWS if name in LARGE_TABLES else N_MUSEUMS * (name in SMALL_TABLES)
        exprs = {"pendiente": "false", **(SMALL_TABLES | LARGE_TABLES).get(name, {})}
        columns = (
            F.expr(exprs.get(f.name, "NULL")).cast(f.type).alias(f.name)
            for f in table.fields
        )
        df = session.range(n_rows, numPartitions=1).select(*columns)
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def large(session, delivered):
    jobs.compact_snapshot(
        session, delivered, delivered / "compact", file_rows=ROWS_PER_FILE
    )
    return delivered / "compact"


@pytest.fixture(scope="module")
def audit(spark, large, tmp_path_factory):
    folder = tmp_path_factory.mktemp("audit")
    jobs.audit_snapshot(spark, large, folder)
    return folder


def publish_with_extra_row(spark, source, folder, name, row):
    """Publish ``source`` with one extra row, bypassing validation."""
    db = Dataset(spark, source)
    extra_df = spark.createDataFrame([row], ALL_TABLES[name].schema)
    publish(
        spark,
        folder,
        lambda: {name: extra_df},
        carried=zip(db.names, map(db.parts, db.names)),
    )
    return folder


def write_inbox(folder, name, rows):
    requests = number_rows(rows, True, N_ROWS, ALL_TABLES[name].row_id)
    write_table(folder / f"{name}.parquet", name, requests)
    return folder


def test_revenue_report_prunes_partitions_by_year(session, large):
    report_df = jobs.revenue_by_period(session, large, year=2025)
    assert report_df.inputFiles() and all(
        "anio=2025" in path for path in report_df.inputFiles()
    )
    assert sum(row.total_ingresos for row in report_df.collect()) == 5 * N_ROWS / 10


def test_ticket_ids_increment_without_full_scan_after_first_run(
    session, delivered, tmp_path
):
    request = {
        "id_museo": 1,
        "tipo_ticket": "adulto",
        "fecha_hora_ticket": datetime(2026, 3, 2),
    }
    source = delivered
    for run in (1, 2):
        inbox = write_inbox(
            tmp_path / f"inbox-{run}", "solicitud_ticket", [request] * run
        )
        with capture_row_metrics(session) as metrics:
            tickets = jobs.issue_tickets(
                session, source, tmp_path / str(run), inbox
            ).collect()
        assert [row.id_ticket for row in tickets] == [N_ROWS - 1 + run]
        assert (metrics.read < SMALL_ROW_LIMIT) == (run == 2)
        source = tmp_path / str(run)


def test_append_stints_rewrites_only_affected_employee_files(session, large, tmp_path):
    employee_ids = [7, 8, 9, 30_000, 30_001]
    base_stint = {"id_museo": 1, "id_estructura_org": 1, "rol_empleado": "curador"}
    stints = [
        {**base_stint, "id_empleado": emp_id, "fecha_inicio": NEW_DAY}
        for emp_id in employee_ids * 2
    ]
    with capture_row_metrics(session) as metrics:
        jobs.append_stints(
            session, large, tmp_path, write_inbox(tmp_path / "in", STINTS.name, stints)
        )
    assert (
        max(metrics.read, metrics.shuffled) < SMALL_ROW_LIMIT
        and metrics.wrote < 2.1 * ROWS_PER_FILE
    )

    history_df = Dataset(session, tmp_path).read(STINTS.name)
    assert (
        history_df.count()
        == history_df.select("seq").distinct().count()
        == N_ROWS + len(employee_ids)
    )
    closed_stints = history_df.filter(F.col("fecha_fin") == NEW_DAY).collect()
    assert sorted(row.seq for row in closed_stints) == [
        N_ROWS // 2 + emp_id for emp_id in employee_ids
    ]


def test_artwork_move_rewrites_only_source_and_target_museum_files(
    session, large, tmp_path
):
    move = {
        **dict.fromkeys([*LOCATION_COLUMNS, "id_empleado"], 150),
        **{"id_obra": 7, "fecha_inicio": NEW_DAY, "fecha_inicio_empleado": FIRST_DAY},
        **{
            "tipo_obtencion": "donado",
            "destacada": "no",
            "valor_obra": 1,
            "orden_recomendado": 1,
        },
    }
    inbox = write_inbox(tmp_path / "in", PLACEMENTS.name, [move])
    with capture_row_metrics(session) as metrics:
        jobs.register_placements(session, large, tmp_path, inbox)
    assert (
        metrics.read < N_ROWS / 2
        and metrics.shuffled < N_ROWS / 2
        and metrics.wrote < SMALL_ROW_LIMIT / 2
    )

    before_df, after_df = (
        Dataset(session, path).read(PLACEMENTS.name) for path in (large, tmp_path)
    )
    change_counts_df = (
        after_df.exceptAll(before_df).groupBy("id_museo_coleccion").count()
    )
    assert dict(change_counts_df.collect()) == {7: 1, 150: N_ROWS // N_MUSEUMS}
    assert after_df.count() == N_ROWS + 1


def test_large_batch_skips_files_between_key_ranges(session, large, tmp_path):
    employee_ids = [*range(400), *range(49_000, 49_400)]
    base_stint = {"id_museo": 1, "id_estructura_org": 1, "rol_empleado": "curador"}
    stints = [
        {**base_stint, "id_empleado": emp_id, "fecha_inicio": NEW_DAY}
        for emp_id in [*employee_ids, None, 2**62]
    ]
    inbox = write_inbox(tmp_path / "in", STINTS.name, stints)
    with capture_row_metrics(session) as metrics:
        merged_df = jobs.append_stints(session, large, tmp_path, inbox)
    assert metrics.read < N_ROWS / 2
    closed_stints = merged_df.filter(F.col("fecha_fin") == NEW_DAY).collect()
    assert sorted(row.id_empleado for row in closed_stints) == employee_ids


def test_incremental_link_merge_rewrites_only_affected_room_files(
    session, large, tmp_path
):
    def make_request(operation, room_id, position=None, **overrides):
        link = {
            **dict.fromkeys(ROOM_LINKS.key, room_id % N_MUSEUMS),
            "id_sala": room_id,
            **overrides,
        }
        return {**link, "operacion": operation, "orden_recorrido": position}

    other_collection = dict.fromkeys(
        ["id_museo_coleccion", "id_estructura_org", "id_coleccion"], 9
    )
    requests = [
        make_request("alta", 7, 2, **other_collection),
        make_request("cambio", 8, 5),
        make_request("baja", 70_000),
    ]
    inbox = write_inbox(
        tmp_path / "in", ROOM_LINKS.name, [*requests, make_request("alta", 40_000, 3)]
    )
    jobs.merge_room_collections(session, large, tmp_path / "first")
    with capture_row_metrics(session) as metrics:
        jobs.merge_room_collections(
            session, tmp_path / "first", tmp_path / "next", inbox
        )
    assert (
        max(metrics.read, metrics.shuffled) < SMALL_ROW_LIMIT
        and metrics.wrote < 2.1 * ROWS_PER_FILE
    )

    before_df, after_df = (
        Dataset(session, tmp_path / run).read("col_sal") for run in ("first", "next")
    )
    columns = ["id_sala", "id_coleccion", "orden_recorrido"]
    assert sorted(after_df.exceptAll(before_df).select(*columns).collect()) == [
        (7, 9, 2),
        (8, 8, 5),
    ]
    assert sorted(before_df.exceptAll(after_df).select(*columns).collect()) == [
        (8, 8, 1),
        (70_000, 0, 1),
    ]


def test_purge_rewrites_only_former_employee_files(session, large, tmp_path):
    former_employee_ids = [60_000, 60_001, 90_000]
    base_stint = {"id_museo": 1, "id_estructura_org": 1, "rol_empleado": "curador"}
    date_range = {"fecha_inicio": date(2000, 1, 1), "fecha_fin": date(2001, 1, 1)}
    stints = [
        {**base_stint, **date_range, "id_empleado": emp_id}
        for emp_id in former_employee_ids
    ]
    inbox = write_inbox(tmp_path / "in", STINTS.name, stints)
    jobs.append_stints(session, large, tmp_path / "employed", inbox)
    with capture_row_metrics(session) as metrics:
        report_df = jobs.purge_former_staff(
            session, tmp_path / "employed", tmp_path / "purged"
        )
    assert metrics.wrote - report_df.count() < 2.1 * ROWS_PER_FILE

    before = Dataset(session, large)
    after = Dataset(session, tmp_path / "purged")
    deleted_rows = (
        before.read(EMPLOYEES.name).exceptAll(after.read(EMPLOYEES.name)).collect()
    )
    assert sorted(row.id_empleado_prof for row in deleted_rows) == former_employee_ids
    assert after.read(EMPLOYEES.name).count() == N_ROWS - len(former_employee_ids)
    assert after.read(STINTS.name).agg(F.count("*"), F.max("seq")).first() == (
        N_ROWS,
        N_ROWS - 1,
    )


@pytest.mark.parametrize("n_requests", [10, 2000])
def test_duplicate_title_check_shuffle_scales_with_batch_size(
    session, large, tmp_path, n_requests
):
    existing_title = (
        Dataset(session, large)
        .read("obra")
        .filter("id_obra = 4321")
        .first()
        .nombre_obra
    )
    text_fields = dict.fromkeys(ALL_TABLES["obra"].columns[2:7], "pintura")
    titles = [existing_title, *(f"it's new\\{n}" for n in range(1, n_requests))]
    artworks = [
        {**text_fields, "nombre_obra": title, "artistas": [{"id_artista": -1}]}
        for title in titles
    ]
    with capture_row_metrics(session) as metrics:
        result_df = jobs.register_works(
            session, large, tmp_path, write_inbox(tmp_path / "in", "obra", artworks)
        )
    assert metrics.shuffled < 10 * n_requests
    assert result_df.filter("reject_code IS NOT NULL").collect() == [
        (N_ROWS, "duplicate_title", 4321)
    ]
    assert jobs.artist_sheet(session, tmp_path, artist_id=-1).count() == n_requests - 1


@pytest.mark.parametrize(
    ("job", "key"),
    [
        (jobs.artwork_card, {"work_id": 4321}),
        (jobs.artist_sheet, {"artist_id": 4321}),
        (jobs.artwork_sheet, {"title": "d93591bdf7860e1e4ee2fca799911215"}),
    ],
)
def test_point_lookup_reads_few_row_groups(session, delivered, large, job, key):
    with capture_row_metrics(session) as metrics:
        rows = records(job(session, large, **key))
    assert rows and metrics.read < SMALL_ROW_LIMIT / 2
    assert_same_rows(rows, records(job(session, delivered, **key)))


def test_incremental_audit_avoids_full_scan(spark, large, audit, tmp_path):
    stint = {
        "id_museo": 1,
        "id_estructura_org": 1,
        "rol_empleado": "curador",
        "id_empleado": 7,
    }
    inbox = write_inbox(
        tmp_path / "in", STINTS.name, [{**stint, "fecha_inicio": NEW_DAY}]
    )
    jobs.append_stints(spark, large, tmp_path / "next", inbox)
    with capture_row_metrics(spark) as metrics:
        report = records(jobs.audit_snapshot(spark, tmp_path / "next", earlier=audit))
    assert metrics.read < SMALL_ROW_LIMIT
    assert_same_rows(report, records(jobs.audit_dataset(spark, tmp_path / "next")))


def test_lists_new_orphan_without_rescanning_valid_rows(spark, large, audit, tmp_path):
    stint = {"seq": -5, "id_empleado": -1, "pendiente": False}
    next_snapshot = publish_with_extra_row(spark, large, tmp_path, STINTS.name, stint)
    with capture_row_metrics(spark) as metrics:
        orphans = jobs.list_orphans(spark, next_snapshot, earlier=audit).collect()
    rooms_without_spaces = [
        ("sala_exposicion", n, "estructura") for n in range(N_MUSEUMS)
    ]
    assert sorted(orphans) == [(STINTS.name, -5, EMPLOYEES.name), *rooms_without_spaces]
    assert metrics.read < SMALL_ROW_LIMIT


def test_incremental_diff_reads_only_changed_files(spark, large, tmp_path):
    ticket = {"id_museo": 1, "id_ticket": N_ROWS}
    first_diff = tmp_path / "first"
    snapshot_v1 = publish_with_extra_row(
        spark, large, tmp_path / "sold", "ticket", ticket
    )
    snapshot_v2 = publish_with_extra_row(
        spark, snapshot_v1, tmp_path / "resold", "ticket", ticket
    )
    jobs.diff_snapshots(spark, large, snapshot_v1, first_diff)
    with capture_row_metrics(spark) as metrics:
        summary = jobs.diff_snapshots(
            spark, snapshot_v1, snapshot_v2, earlier=first_diff
        ).collect()
    assert (
        metrics.shuffled < SMALL_ROW_LIMIT and metrics.read < SMALL_ROW_LIMIT
    ), metrics

    n_keys = {(row.table_name, row.change): row.n_keys for row in summary}
    assert n_keys.pop(("ticket", "updated")) == 1
    assert {change for _, change in n_keys} == {"unchanged"}
    assert n_keys["ticket", "unchanged"] == n_keys["art_obra", "unchanged"] == N_ROWS
    with pytest.raises(ValueError, match="does not hold the changes that led to"):
        jobs.diff_snapshots(spark, large, snapshot_v2, earlier=first_diff)


@pytest.mark.parametrize("n_keys", [0, 3, 5000])
def test_split_by_batch_keys_preserves_rows_with_few_false_positives(spark, n_keys):
    stored_df = spark.range(-1, 50_000).selectExpr("nullif(id, -1) AS key")
    batch_df = spark.range(n_keys).selectExpr("int(nullif(id * 7, 0)) AS key")
    batch_keys = {row.key for row in batch_df.collect()}
    candidate_keys, pruned_keys = (
        {r.key for r in df.collect()}
        for df in split_by_batch_keys(stored_df, batch_df, "key")
    )
    assert batch_keys <= candidate_keys and len(candidate_keys) <= n_keys + 50
    assert (
        len(candidate_keys) + len(pruned_keys)
        == len(candidate_keys | pruned_keys)
        == 50_001
    )
    assert without(stored_df.dropna(), batch_df, "key").count() == 50_000 - len(
        batch_keys - {None}
    )


@pytest.mark.parametrize(
    ("ids", "n_ranges"),
    [
        ([], 0),
        ([None], 0),
        (range(0, 50_000, 7), 1),
        ([*range(-700, 700), *range(30_000, 31_000), -(2**63), 2**63 - 1, None], 4),
    ],
)
def test_range_predicate_covers_all_ids_and_excludes_large_gaps(spark, ids, n_ranges):
    batch_df = spark.createDataFrame([(value,) for value in ids], "id long")
    predicate = build_range_predicate(batch_df, "id")
    assert (
        batch_df.filter(predicate).count() == len(ids)
        and predicate.count(">=") == n_ranges
    )
    assert spark.range(50_000, 60_000).filter(predicate).isEmpty()
