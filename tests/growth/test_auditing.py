"""Test that auditing an append-only change does not shuffle full rows."""

from random import Random

from tests.support.tables import (
    number_rows,
    capture_row_metrics,
    write_table,
    write_tables,
)
from vitrina import jobs
from vitrina.schema.tables import WORKS
from vitrina.sources.dataset import Dataset
from vitrina.sources.parts import Parts
from vitrina.sources.snapshot import publish

N_ROWS, TEXT_BYTES = 2_000, 2_000


def test_audits_appended_rows_without_shuffling_full_rows(spark, tmp_path):
    source = write_tables(tmp_path / "first")
    rng = Random(1)
    jobs.audit_snapshot(spark, source, tmp_path / "audit")
    works = [
        {"nombre_obra": rng.randbytes(TEXT_BYTES // 2).hex()} for _ in range(N_ROWS)
    ]
    write_table(
        tmp_path / "more.parquet", WORKS.name, number_rows(works, False, key="id_obra")
    )
    db = Dataset(spark, source)
    appended = Parts(WORKS.schema, (f"file:{tmp_path}/more.parquet",))
    parts = [*zip(db.names, map(db.parts, db.names)), (WORKS.name, appended)]
    publish(spark, tmp_path / "next", dict, carried=parts)
    with capture_row_metrics(spark) as metrics:
        report = jobs.audit_snapshot(
            spark, tmp_path / "next", earlier=tmp_path / "audit"
        ).collect()
    violations = {
        (row.table_name, row.rule): row.violations for row in report if row.violations
    }
    assert violations == {
        (WORKS.name, "too_long"): N_ROWS,
        (WORKS.name, "required"): N_ROWS,
    }
    assert metrics.shuffled_bytes < N_ROWS * TEXT_BYTES / 10
