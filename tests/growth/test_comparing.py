"""Test that diffing two versions of a table shuffles little more than one version's keys."""

import pytest

from tests.support.tables import capture_row_metrics
from vitrina.plans.database.changes import compare_table
from vitrina.schema.tables import LANGUAGES

N_ROWS = 100_000


@pytest.mark.parametrize("n_updated", [0, 3])
def test_compares_only_changed_buckets_by_key(session, n_updated):
    old_df = session.range(N_ROWS, numPartitions=2).selectExpr(
        "id AS id_idioma", "'a' AS nombre"
    )
    new_df = old_df.selectExpr(
        "id_idioma", f"if(id_idioma < {n_updated}, NULL, nombre) AS nombre"
    )
    with capture_row_metrics(session) as metrics:
        _, summary_df = compare_table(old_df, new_df, LANGUAGES)
        key_counts = {row.change: row.n_keys for row in summary_df.collect()}
    assert key_counts.pop("updated", 0) == n_updated
    assert key_counts == {"unchanged": N_ROWS - n_updated}
    assert metrics.shuffled < 1.2 * N_ROWS
