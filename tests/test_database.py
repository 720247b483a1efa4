"""Tests for dumping, importing, restoring and purging the relational database."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support.tables import (
    assert_same_rows,
    number_rows,
    records,
    write_table,
    write_tables,
)
from vitrina import jobs
from vitrina.plans.database import importing
from vitrina.schema.relational import RELATIONAL_TABLES, WORKERS
from vitrina.schema.tables import WORKER_ID
from vitrina.sources.dataset import Dataset
from vitrina.sources.snapshot import find_snapshot

ALIASES = {
    "id_estructura_org": "id_estructura",
    "id_estructura_fisica": "id_estructura",
    "tipo_estructura": "tipo",
}


def read_output_tables(spark, folder):
    tables = find_snapshot(spark, folder).tables
    paths = {
        name: table.paths[0].removeprefix("file:")
        for name, table in tables.items()
        if table.paths
    }
    return {name: pq.read_table(path).to_pylist() for name, path in paths.items()}


def make_person(document):
    names = dict.fromkeys(
        ["primer_nombre", "primer_apellido", "segundo_apellido"], f"N{document}"
    )
    degrees = '[{"titulo": "Arte", "ano": "1999-1-1", "especialidad": "Óleo"}]'
    nested = {"idiomas": [3], "formaciones": degrees}
    return {
        **names,
        **nested,
        "fecha_nacimiento": date(1970, 1, 1),
        "doc_identidad": document,
    }


@pytest.fixture(scope="module")
def imported(spark, folder_of, tmp_path_factory):
    """Import the sample data plus rows the dataset cannot represent, resuming after one failure."""
    root = tmp_path_factory.mktemp("import")
    jobs.dump_database(spark, folder_of("sf0.001"), root / "sample")
    dump = read_output_tables(spark, root / "sample")
    dump["artista"].append(
        {"id_artista": -1, "descripcion_estilo_tecnicas": "sin obras"}
    )
    dump[WORKERS.name].append(
        dict(zip(WORKERS.columns, [-1, "Sin", "Turnos", 1, "vigilancia"]))
    )
    dump["lugar"].append(
        {"id_lugar": -1, "nombre_lugar": "Sin ciudades", "tipo": "pais"}
    )
    for degree in dump["formacion_profesional"]:
        degree["id_formacion"] *= 10
    parents = {-1: -2, -2: -1, -3: -3, -4: -5, -5: None} | {
        -n: -n - 1 for n in range(10, 110)
    }
    unit = {
        "id_museo": 1,
        "nombre": "u",
        "nivel": "Nivel 1",
        "tipo": "seccion",
        "id_jerarquia_museo": 1,
    }
    dump["estructura_organizacional"] += [
        {**unit, "id_estructura_org": node, "id_jerarquia_estructura": parent}
        for node, parent in [*parents.items(), (-20, -5), (-5, -4)]
    ]
    (root / "dump").mkdir()
    for name, table in RELATIONAL_TABLES.items():
        rows = pa.Table.from_pylist(dump[name], to_arrow_schema(table.schema))
        if name.startswith("estructura"):
            rows = rows.rename_columns(
                [ALIASES.get(column, column) for column in table.columns]
            )
        pq.write_table(rows, root / "dump" / f"{name}.parquet")

    original_fn = importing._sorted_out
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            importing,
            "_sorted_out",
            lambda *args: 1 / 0 if args[2] else original_fn(*args),
        )
        jobs.import_database(spark, root / "dump", root / "imported")
    assert find_snapshot(spark, root / "imported") is None
    jobs.import_database(spark, root / "dump", root / "imported")
    return root / "imported"


def test_import_allows_cycles_and_forward_references_but_cascades_orphans(
    spark, imported
):
    tables = read_output_tables(spark, imported)
    loaded, quarantined = (
        sorted(
            (-row["id_estructura_org"], row.get("reject_code"))
            for row in tables[name]
            if row["nombre"] == "u"
        )
        for name in (
            "estructura_organizacional",
            "quarantine_estructura_organizacional",
        )
    )
    assert loaded == [(node, None) for node in [1, 2, 3, 4, 5, *range(10, 21)]]
    assert quarantined == [
        (5, "duplicate_key"),
        *((node, "orphan") for node in range(20, 110)),
    ]


def test_restore_and_dump_round_trip_preserves_all_tables(spark, imported, tmp_path):
    jobs.restore_database(spark, imported, tmp_path / "restored")
    assert (
        not jobs.audit_database(spark, tmp_path / "restored")
        .where("violations > 0")
        .collect()
    )
    hire = {**make_person(10**9), "id_empleado_prof": 10**9, "pendiente": True}
    write_table(
        tmp_path / "inbox" / "empleado_profesional.parquet",
        "empleado_profesional",
        [hire],
    )
    jobs.register_employees(
        spark, tmp_path / "restored", tmp_path / "next", tmp_path / "inbox"
    )
    jobs.dump_database(spark, tmp_path / "next", tmp_path / "dumped")

    before = read_output_tables(spark, imported)
    after = read_output_tables(spark, tmp_path / "dumped")
    for name in RELATIONAL_TABLES:
        assert before[name], name
        existing_rows = [
            row for row in after[name] if row.get("id_empleado_prof") != 10**9
        ]
        assert_same_rows(existing_rows, before[name])
    assert -1 in {row["id_artista"] for row in after["artista"]}
    assert -1 in {row[WORKER_ID] for row in after[WORKERS.name]}
    assert -1 in {row["id_lugar"] for row in after["lugar"]}
    max_id_before, max_id_after = (
        max(r["id_formacion"] for r in t["formacion_profesional"])
        for t in (before, after)
    )
    assert max_id_after == max_id_before + 1


def test_room_with_two_imported_collections_appears_in_both_itineraries(
    spark, tmp_path
):
    dump = {
        "museo": ["1,Arte,,1900-01-01,1"],
        "coleccion_permanente": ["1,1,7,Siete,,,1", "1,1,8,Ocho,,,2"],
        "sala_exposicion": ["1,1,1,Sala,"],
        "col_sal": ["1,1,1,1,1,8,2", "1,1,1,1,1,7,3"],
    }
    for name, lines in dump.items():
        header = ",".join(RELATIONAL_TABLES[name].columns)
        (tmp_path / f"{name}.csv").write_text(
            "\n".join([header, *lines]), encoding="utf-8"
        )
        jobs.load_table(
            spark, tmp_path / f"{name}.csv", name, tmp_path / "loaded" / name
        )

    jobs.restore_database(spark, tmp_path / "loaded", tmp_path / "folded")

    itinerary_df = jobs.collection_itinerary(spark, tmp_path / "folded")
    assert itinerary_df.select(
        "nombre_coleccion", "orden_recorrido_sala"
    ).collect() == [("Siete", 3), ("Ocho", 2)]


def test_audit_counts_null_duplicate_orphan_and_malformed_entries(run):
    # The degrees JSON is intentionally malformed.
    employee = {
        "id_empleado_prof": 1,
        "idiomas": [99, 3, 3, None],
        "formaciones": "[{broken",
    }
    work = {"id_obra": 1, "artistas": [None, {"id_artista": 5}, {"id_artista": 5}]}
    audit_rows = run(
        jobs.audit_database,
        "table_name rule violations",
        empleado_profesional=number_rows([employee], False),
        obra=number_rows([work], False),
        idioma=[{"id_idioma": 3}],
    )
    child_tables = ("art_obra", "emp_idi", "formacion_profesional")
    assert [row for row in audit_rows if row[0] in child_tables and row[2]] == [
        ("art_obra", "duplicate_key", 1),
        ("art_obra", "required", 1),
        ("emp_idi", "duplicate_key", 1),
        ("emp_idi", "orphan", 1),
        ("emp_idi", "required", 1),
        ("formacion_profesional", "required", 1),
    ]


def test_purge_cascades_to_child_rows_and_preserves_referential_integrity(
    spark, tmp_path
):
    stint = {"id_museo": 1, "id_estructura_org": 1, "fecha_inicio": date(2000, 1, 1)}
    end_dates = [
        (1, date(2010, 5, 5)),
        (2, date(2010, 5, 6)),
        (3, None),
        (4, date(2001, 1, 1)),
    ]
    employee = {"idiomas": [3], "formaciones": '[{"titulo": "Arte"}]'}
    record = {**stint, "id_empleado": 4, "fecha_inicio_hist_empleado": date(2000, 1, 1)}
    source = write_tables(
        tmp_path / "source",
        empleado_profesional=number_rows([employee] * 5, False, key="id_empleado_prof"),
        historico_empleado=number_rows(
            [{**stint, "id_empleado": n, "fecha_fin": end} for n, end in end_dates],
            False,
        ),
        historico_mantenimiento_realizado=number_rows(
            [record], False, key="id_historico_mant_re"
        )
        * 2,
    )
    for _ in range(2):
        report_df = jobs.purge_former_staff(
            spark, source, tmp_path / "purged", cutoff=date(2010, 5, 5)
        )
        assert sorted(report_df.collect()) == [
            (1, "deleted", 1, 0, 0),
            (2, "not_due", 1, 0, 0),
            (3, "not_due", 1, 0, 0),
            (4, "referenced", 1, 0, 1),
            (5, "not_due", 0, 0, 0),
        ]
    db = Dataset(spark, tmp_path / "purged")
    for name in (
        "empleado_profesional",
        "historico_empleado",
        "emp_idi",
        "formacion_profesional",
    ):
        employee_ids = (
            row.get("id_empleado_prof") or row["id_empleado"]
            for row in records(db.read(name))
        )
        assert sorted(employee_ids) == (
            [2, 3, 4] if name == "historico_empleado" else [2, 3, 4, 5]
        ), name


def test_purge_retains_only_request_ids_in_logs(spark, tmp_path):
    position = {"id_museo": 1, "id_estructura_org": 1, "rol_empleado": "curador"}
    stint = {
        **position,
        "id_empleado": 1,
        "fecha_inicio": date(2000, 1, 1),
        "fecha_fin": date(2001, 1, 1),
    }
    employees = number_rows(
        map(make_person, [777, 888, 777]), True, key="id_empleado_prof"
    )
    source = write_tables(
        tmp_path / "source",
        empleado_profesional=employees,
        historico_empleado=number_rows([stint], True),
        estructura=number_rows(
            [{"clase": "organizacional", "id_museo": 1}], False, key="id_estructura"
        ),
        idioma=[{"id_idioma": 3}],
    )
    jobs.register_employees(spark, source, tmp_path / "hired")
    jobs.append_stints(spark, tmp_path / "hired", tmp_path / "employed")
    jobs.purge_former_staff(spark, tmp_path / "employed", tmp_path / "purged")

    db = Dataset(spark, tmp_path / "purged")
    db_contents = str([records(db.read(name)) for name in db.names])
    assert (
        "888" in db_contents
        and "777" not in db_contents
        and "curador" not in db_contents
    )
    assert (
        jobs.register_employees(spark, tmp_path / "purged", inbox=source).collect()
        == []
    )
