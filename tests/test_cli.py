"""Tests for the command-line interface."""

from datetime import date

import pytest

from vitrina import cli, jobs


@pytest.fixture(autouse=True)
def _shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in jobs.__all__)


def test_passes_typed_options_to_job(spark, folder_of, tmp_path):
    output_path = str(tmp_path / "due")
    cli.main(
        [
            "maintenance_due",
            folder_of("sf0.001"),
            "--as-of",
            "1990-01-01",
            "--save",
            output_path,
        ]
    )
    assert {row.n_done for row in spark.read.parquet(output_path).collect()} == {0}


def test_prints_result_without_save_option(folder_of, capsys):
    cli.main(
        ["revenue_by_period", folder_of("sf0.001"), "--mode", "año", "--museum-id", "1"]
    )
    assert "2025-12-01" in capsys.readouterr().out


def test_dates_default_to_today_and_flags_can_be_disabled():
    parse = cli._build_parser().parse_args
    assert parse(["register_employees", "tables"]).as_of == date.today()
    assert parse(["collection_itinerary", "tables"]).further_links
    assert not parse(
        ["collection_itinerary", "tables", "--no-further-links"]
    ).further_links
