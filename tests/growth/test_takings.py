"""Test that no task in the event sales report aggregates a fixed fraction of all tickets."""

from datetime import date, timedelta

from tests.support.tables import number_rows, capture_row_metrics, write_tables
from vitrina import jobs

N_MUSEUMS, N_DAYS = 400, 100


def test_distributes_daily_museum_sales_across_tasks(session, tmp_path):
    days = [date(2025, 1, 1) + timedelta(n) for n in range(N_DAYS)]
    sales = [
        {"id_museo": m, "fecha_hora_ticket": day}
        for m in range(N_MUSEUMS)
        for day in days
    ]
    tickets = [{**sale, "id_ticket": n, "precio": 2} for n, sale in enumerate(sales)]
    dates = {"fecha_inicio_evento": days[26], "fecha_fin_evento": days[30]}
    events = number_rows([{"id_museo": m, **dates} for m in range(N_MUSEUMS)], False)
    source = write_tables(tmp_path, ticket=tickets, evento=events)
    with capture_row_metrics(session) as metrics:
        report = jobs.event_ticket_sales(session, source).collect()
    totals = [
        (row.n_tickets, row.total_ingresos, row.n_tickets_before) for row in report
    ]
    assert totals == [(5, 10, 3)] * N_MUSEUMS
    assert metrics.most_fetched < len(tickets) / 4
