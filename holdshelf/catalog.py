"""Registry of reports, jobs and streams, keyed by name."""

from collections.abc import Callable

from holdshelf.audits import copies, exclusions, holds, integrity, links, orders
from holdshelf.fulfilment import (
    fill_dates,
    pull_list,
    queues,
    recalls,
    related_titles,
    substitutes,
    transfers,
)
from holdshelf.insights import affinity, backlog, patrons, sampling, sketches
from holdshelf.jobs import (
    branch_files,
    database,
    history,
    metadata_sync,
    refresh,
    snapshots,
    stored_baseline,
    system_wide,
    validation,
)
from holdshelf.models import anomalies, forecast, recommendations, segments, wait_risk
from holdshelf.outcomes import changes, fills, reviews
from holdshelf.plans import baseline, counts, diagnostics, reports, supply
from holdshelf.purchasing import budget, scenarios
from holdshelf.streaming import arrivals, demand, on_order, repeats, visits


def _index_by_name(*functions: Callable) -> dict[str, Callable]:
    return {function.__name__: function for function in functions}


# Functions that take a SparkSession and a directory of source tables and return a DataFrame.
REPORTS = _index_by_name(
    reports.bib_ratio_report,
    reports.volume_ratio_report,
    reports.unfilled_holds,
    reports.holds_without_active_copies,
    reports.remaining_holds,
    baseline.baseline_holds,
    baseline.baseline_holds_all_levels,
    baseline.preview_holds,
    counts.active_hold_counts,
    counts.bib_hold_counts,
    counts.volume_hold_counts,
    supply.active_copies_by_bib,
    supply.active_copies_by_volume,
    supply.copies_on_order,
    diagnostics.record_display_keys,
    diagnostics.lookup_bib_counts,
    diagnostics.hold_delay_status,
    diagnostics.holds_by_record_type,
    diagnostics.linked_record_counts,
    diagnostics.volume_hold_labels,
    integrity.load_source_tables,
    integrity.orphan_reference_audit,
    integrity.location_code_variants,
    exclusions.explain_unreported_titles,
    exclusions.baseline_exclusion_funnel,
    exclusions.uncatalogued_title_demand,
    links.ambiguous_parent_links,
    links.inflated_copy_counts,
    links.volume_copies_missing_from_title,
    copies.stale_in_transit_copies,
    copies.copy_status_by_material,
    orders.multi_order_reconciliation,
    orders.received_without_copies,
    orders.orders_without_demand,
    orders.overdue_orders,
    holds.duplicate_patron_holds,
    holds.holds_of_lapsed_patrons,
    holds.expired_hold_demand,
    budget.copies_to_buy,
    budget.allocate_purchase_budget,
    scenarios.threshold_sensitivity,
    scenarios.ratio_under_demand_rules,
    scenarios.title_demand_all_levels,
    queues.hold_queue_positions,
    queues.ratio_breach_dates,
    fill_dates.hold_fill_date_estimate,
    pull_list.allocate_copies_to_holds,
    pull_list.item_holds_on_inactive_copies,
    recalls.overdue_loan_recalls,
    transfers.branch_supply_gap,
    transfers.copy_transfer_plan,
    substitutes.substitute_titles,
    related_titles.shared_copy_title_groups,
    related_titles.replacement_title_chains,
    backlog.hold_age_cube,
    backlog.wait_percentiles,
    backlog.daily_backlog,
    backlog.top_titles_per_branch,
    patrons.patron_hold_summary,
    affinity.co_held_titles,
    affinity.frequent_title_sets,
    sketches.approx_waiting_patrons,
    sketches.approx_wait_quantiles,
    sketches.approx_most_held_records,
    sketches.approx_branch_overlap,
    sampling.unfilled_holds_audit_sample,
    changes.snapshot_changes,
    fills.hold_outcome_rates,
    fills.time_to_fill_curve,
    fills.fill_estimate_backtest,
    reviews.unusual_activity_backtest,
    wait_risk.long_wait_risk,
    forecast.title_demand_forecast,
    recommendations.title_recommendations,
    segments.patron_segments,
    anomalies.unusual_patron_activity,
)

# Like REPORTS, but these also write their results to storage.
JOBS = _index_by_name(
    system_wide.system_wide_holds_job,
    system_wide.problem_holds_worklist,
    stored_baseline.reports_from_stored_baseline,
    refresh.refresh_counts_from_changes,
    snapshots.export_holds_snapshot,
    database.export_report_to_database,
    validation.validate_holds,
    branch_files.branch_worklist_files,
    history.backfill_ratio_history,
    history.ratio_watchlist_upsert,
)

# Jobs that ingest source data and therefore always require a target.
IMPORTS = _index_by_name(database.extract_tables, metadata_sync.sync_metadata)

# Job steps that can also be run individually.
STEPS = _index_by_name(
    stored_baseline.store_baseline, stored_baseline.report_from_baseline
)

# Streaming jobs on live feeds.
STREAMS = _index_by_name(
    arrivals.track_baseline,
    arrivals.track_ratio_alerts,
    demand.track_branch_demand,
    demand.track_queue_heads,
    visits.track_sessions,
    repeats.track_repeats,
    on_order.track_copies_on_order,
)

# Streaming jobs replayed from a directory of source tables.
REPLAYS = _index_by_name(
    arrivals.stream_baseline_holds,
    arrivals.stream_ratio_alerts,
    demand.stream_branch_demand,
    demand.stream_queue_heads,
    visits.stream_patron_sessions,
    repeats.stream_repeat_holds,
    on_order.stream_copies_on_order,
)
