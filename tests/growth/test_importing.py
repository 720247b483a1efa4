"""Test that an import shuffles only keys and potentially invalid rows."""

from tests.support.tables import capture_row_metrics
from vitrina.plans.database import importing
from vitrina.schema.relational import DEGREES

N_ROWS = 20_000


def test_loads_valid_rows_without_shuffling_them(session):
    df = session.range(N_ROWS, numPartitions=2).selectExpr(
        "CASE WHEN id = 0 THEN -1 WHEN id = 1 THEN 2 ELSE id % 50 END AS id_empleado_prof",
        "if(id = 1, 2, id) AS id_formacion",
        "if(id = 3, NULL, sha2(string(id), 256)) AS nombre_titulo",
        "DATE '2020-01-01' AS ano",
        "sha2(string(id), 512) AS descripcion_especialidad",
    )
    loaded = {"empleado_profesional": session.range(50).toDF("id_empleado_prof")}
    with capture_row_metrics(session) as metrics:
        valid, rejected = (
            t.collect() for t in importing._sorted_out(df, DEGREES, loaded).values()
        )
    reject_codes = sorted((row.id_formacion, row.reject_code) for row in rejected)
    assert reject_codes == [(0, "orphan"), (2, "duplicate_key"), (3, "required")]
    assert sorted(row.id_formacion for row in valid) == [2, *range(4, N_ROWS)]
    assert metrics.shuffled_bytes < 40 * N_ROWS
