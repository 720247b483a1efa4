"""Re-export all jobs in a single namespace: ``jobs.<name>(spark, source, ...)``."""

from vitrina.plans.catalogue.artists import check_artist_lifespan, upsert_artists
from vitrina.plans.catalogue.itineraries import (
    collection_itinerary,
    collection_itinerary_all_links,
    current_featured_works,
    featured_itinerary,
    room_tour,
)
from vitrina.plans.catalogue.sheets import artist_sheet, artwork_card, artwork_sheet
from vitrina.plans.catalogue.work_files import export_work_files, load_work_files
from vitrina.plans.catalogue.works import (
    check_duplicate_works,
    find_title_variants,
    register_works,
)
from vitrina.plans.database.changes import apply_changes, diff_snapshots
from vitrina.plans.database.compaction import compact_snapshot
from vitrina.plans.database.importing import import_database
from vitrina.plans.database.intake_run import run_intake
from vitrina.plans.database.relational import (
    audit_database,
    build_database,
    dump_database,
)
from vitrina.plans.database.restoring import restore_database
from vitrina.plans.events.bookings import register_events
from vitrina.plans.events.calendar import check_event_overlap
from vitrina.plans.events.rescheduling import reschedule_events
from vitrina.plans.events.takings import event_ticket_sales
from vitrina.plans.maintenance.attention import maintenance_due, works_without_keeper
from vitrina.plans.maintenance.records import (
    check_maintenance_role,
    register_maintenance,
)
from vitrina.plans.models.estimates import estimate_work_value, predict_event_attendance
from vitrina.plans.models.forecast import forecast_daily_tickets
from vitrina.plans.models.segments import segment_museums
from vitrina.plans.network.exchange import (
    museum_exchange_groups,
    museum_exchange_rank,
    work_transfers,
)
from vitrina.plans.network.sketches import (
    approx_arrival_times,
    approx_distinct_artists,
    approx_value_quantiles,
)
from vitrina.plans.network.visits import annual_visits, museum_scorecard
from vitrina.plans.placements.checks import (
    assign_keys,
    audit_placement_history,
    check_featured_slot,
    check_placement_dates,
    check_reused_placement_id,
)
from vitrina.plans.placements.end_dates import chain_placements, close_open_placements
from vitrina.plans.placements.holdings import holdings_value_by_year
from vitrina.plans.placements.moves import register_placements
from vitrina.plans.placements.neighbours import co_exhibited_artists
from vitrina.plans.placements.ranks import (
    clamp_ranks,
    compact_ranks,
    shift_rank_conflicts,
)
from vitrina.plans.placements.tours import replay_tour_ranks
from vitrina.plans.quality.constraints import (
    audit_dataset,
    check_domains,
    check_foreign_keys,
    check_primary_keys,
    check_required,
)
from vitrina.plans.quality.incremental import audit_snapshot, list_orphans
from vitrina.plans.quality.raw_tables import load_table
from vitrina.plans.staff.assignments import register_assignments
from vitrina.plans.staff.degrees import conform_degrees
from vitrina.plans.staff.employees import register_employees
from vitrina.plans.staff.guards import guard_coverage
from vitrina.plans.staff.retention import purge_former_staff
from vitrina.plans.staff.stints import append_stints
from vitrina.plans.staff.workforce import (
    staff_headcount_by_year,
    staff_language_coverage,
    staff_turnover,
)
from vitrina.plans.structure.collections import insert_collections
from vitrina.plans.structure.hierarchy import (
    check_org_hierarchy,
    check_space_hierarchy,
    register_org_units,
    register_spaces,
)
from vitrina.plans.structure.rollups import org_unit_rollup, room_paths
from vitrina.plans.structure.room_links import (
    merge_room_collections,
    reconcile_room_collections,
)
from vitrina.plans.tickets.revenue import (
    revenue_by_period,
    revenue_by_place,
    revenue_per_open_day,
    revenue_spikes,
    revenue_summary,
    ticket_revenue,
)
from vitrina.plans.tickets.sales import issue_tickets, merge_daily_revenue
from vitrina.plans.tickets.terms import (
    audit_ticket_prices,
    closure_periods,
    price_timeline,
)
from vitrina.streaming.events import stream_event_bookings
from vitrina.streaming.histories import (
    stream_placements,
    stream_stint_history,
    stream_work_locations,
)
from vitrina.streaming.tickets import (
    stream_hourly_demand,
    stream_issue_tickets,
    stream_monthly_revenue,
    stream_sales_bursts,
)

__all__ = [
    "annual_visits",
    "append_stints",
    "apply_changes",
    "approx_arrival_times",
    "approx_distinct_artists",
    "approx_value_quantiles",
    "artist_sheet",
    "artwork_card",
    "artwork_sheet",
    "assign_keys",
    "audit_database",
    "audit_dataset",
    "audit_placement_history",
    "audit_snapshot",
    "audit_ticket_prices",
    "build_database",
    "chain_placements",
    "check_artist_lifespan",
    "check_domains",
    "check_duplicate_works",
    "check_event_overlap",
    "check_featured_slot",
    "check_foreign_keys",
    "check_maintenance_role",
    "check_org_hierarchy",
    "check_placement_dates",
    "check_primary_keys",
    "check_required",
    "check_reused_placement_id",
    "check_space_hierarchy",
    "clamp_ranks",
    "close_open_placements",
    "closure_periods",
    "co_exhibited_artists",
    "collection_itinerary",
    "collection_itinerary_all_links",
    "compact_ranks",
    "compact_snapshot",
    "conform_degrees",
    "current_featured_works",
    "diff_snapshots",
    "dump_database",
    "estimate_work_value",
    "event_ticket_sales",
    "export_work_files",
    "featured_itinerary",
    "find_title_variants",
    "forecast_daily_tickets",
    "guard_coverage",
    "holdings_value_by_year",
    "import_database",
    "insert_collections",
    "issue_tickets",
    "list_orphans",
    "load_table",
    "load_work_files",
    "maintenance_due",
    "merge_daily_revenue",
    "merge_room_collections",
    "museum_exchange_groups",
    "museum_exchange_rank",
    "museum_scorecard",
    "org_unit_rollup",
    "predict_event_attendance",
    "price_timeline",
    "purge_former_staff",
    "reconcile_room_collections",
    "register_assignments",
    "register_employees",
    "register_events",
    "register_maintenance",
    "register_org_units",
    "register_placements",
    "register_spaces",
    "register_works",
    "replay_tour_ranks",
    "reschedule_events",
    "restore_database",
    "revenue_by_period",
    "revenue_by_place",
    "revenue_per_open_day",
    "revenue_spikes",
    "revenue_summary",
    "room_paths",
    "room_tour",
    "run_intake",
    "segment_museums",
    "shift_rank_conflicts",
    "staff_headcount_by_year",
    "staff_language_coverage",
    "staff_turnover",
    "stream_event_bookings",
    "stream_hourly_demand",
    "stream_issue_tickets",
    "stream_monthly_revenue",
    "stream_placements",
    "stream_sales_bursts",
    "stream_stint_history",
    "stream_work_locations",
    "ticket_revenue",
    "upsert_artists",
    "work_transfers",
    "works_without_keeper",
]
