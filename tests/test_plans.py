"""Tests for query plan properties that affect performance at scale but not results."""

import re

import pytest

from vitrina import jobs


@pytest.fixture
def plan(spark, folder_of, capsys):
    def explain(job, **parameters):
        job(spark, folder_of("sf0.001"), **parameters).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_period_and_museum_filters_are_pushed_down_to_ticket_scan(plan):
    plan_text = plan(jobs.revenue_by_period, month=2, museum_id=1)
    (pushed_filters,) = re.findall("PushedFilters: (.*)", plan_text)
    assert "EqualTo(id_museo,1)" in pushed_filters
    assert "GreaterThanOrEqual(fecha_hora_ticket,2025-02-01)" in pushed_filters
    assert "LessThanOrEqual(fecha_hora_ticket,2025-02-28)" in pushed_filters
    assert "id_ticket" not in plan_text


def test_revenue_summary_uses_one_scan_and_one_shuffle(plan):
    plan_text = plan(jobs.revenue_summary)
    assert (
        len(re.findall(r"\) Scan parquet", plan_text))
        == len(re.findall(r"\) Exchange", plan_text))
        == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.annual_visits,
        jobs.artwork_sheet,
        jobs.audit_ticket_prices,
        jobs.check_event_overlap,
        jobs.closure_periods,
        jobs.conform_degrees,
        jobs.event_ticket_sales,
        jobs.forecast_daily_tickets,
        jobs.guard_coverage,
        jobs.reconcile_room_collections,
        jobs.revenue_per_open_day,
    ],
)
def test_plan_uses_only_equi_joins_and_no_python_udfs(plan, job):
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|Python|Arrow", plan(job)
    )
