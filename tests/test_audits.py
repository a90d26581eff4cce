"""Test each audit against hand-computed expected results."""

from decimal import Decimal

from holdshelf.audits import copies, exclusions, holds, integrity, links, orders
from holdshelf.plans.counts import bib_hold_counts, volume_hold_counts
from tests.support.compare import values
from tests.support.library import LONG_AGO, NOW, ago


def sorted_rows(df):
    return sorted(values(df, "*"))


def test_flags_titles_reported_only_due_to_expired_holds(library, run):
    false_positive, true_positive, unreported = (
        library.title(copies=1, holds=n) for n in (3, 4, 1)
    )
    for title in (false_positive, true_positive, unreported):
        library.hold(title, expires_gmt=ago(hours=13))
    library.hold(library.title(copies=1), expires_gmt=ago(hours=12))
    assert sorted_rows(run(holds.expired_hold_demand)) == [
        (false_positive, "b", false_positive, 4, 1, True, True),
        (true_positive, "b", true_positive, 5, 1, True, False),
        (unreported, "b", unreported, 2, 1, False, False),
    ]


def test_flags_shortages_masked_by_overdue_orders(library, run):
    masked, no_shortage, on_time = (library.title(copies=1, holds=n) for n in (4, 3, 4))
    library.order(masked, (1, "main"), (1, "east"), (2, "multi"))
    library.order(no_shortage, (1, "main"))
    library.receive(library.order(on_time, (1, "main")))
    library.order(on_time, (1, "main"))
    library.rows["record_metadata"][-1]["creation_date_gmt"] = ago(days=90)
    assert sorted_rows(run(orders.overdue_orders)) == [
        (masked, 1, 2, LONG_AGO, 4, 1, True),
        (no_shortage, 1, 1, LONG_AGO, 3, 1, False),
    ]


def test_most_frequent_location_spelling_is_canonical(library, run):
    library.holds(1, 2, pickup_location_code="MAIN")
    library.copy(at="main ")
    library.copy(at="main")
    library.copy(at="East")
    assert sorted_rows(run(integrity.location_code_variants)) == [
        ("hold_request", "MAIN", 2, "main"),
        ("item_record", "main ", 1, "main"),
    ]


def test_classifies_held_titles_by_first_matching_rule(library, run):
    titles = {
        "no_title_row": library.record("b"),
        "uncatalogued": library.title("s", catalogued=None),
        "excluded_material": library.title("s"),
        "no_baseline_hold": library.title(),
        "no_active_hold": library.title(),
        "no_active_copy": library.title(holds=1),
        "reported": library.title(copies=1, holds=4),
        "covered_by_orders": library.title(copies=1, holds=4),
        "within_threshold": library.title(copies=1, holds=3),
    }
    for title in titles.values():
        library.hold(title, is_frozen=True)
    library.hold(titles["no_active_hold"], patron_record_id=library.patron(255))
    library.order(titles["covered_by_orders"], (1, "main"))
    expected = zip(titles.values(), [1, 1, 1, 1, 2, 2, 5, 5, 4], titles, strict=True)
    assert sorted_rows(run(exclusions.explain_unreported_titles)) == list(expected)


def test_funnel_attributes_holds_to_first_failed_filter(library, run):
    title = library.title(holds=2)
    library.volume(title, holds=1)
    library.hold(library.copy(title), is_ir=True)
    library.hold(title, is_ill=None, is_frozen=True)
    library.hold(library.volume(), is_frozen=None)
    library.volume(holds=1)
    library.title("n", catalogued=None, holds=1)
    library.hold(library.title(None), patron_record_id=None)
    library.hold(title, patron_record_id=None)
    reasons = "record_type inter_library frozen no_title uncatalogued material patron_type".split()
    expected = [("counted", 3, 0.3), *[(reason, 1, 0.1) for reason in reasons]]
    assert sorted_rows(run(exclusions.baseline_exclusion_funnel)) == sorted(expected)


def test_funnel_reconciles_with_report_counts(spark, awkward):
    funnel = dict(
        values(exclusions.baseline_exclusion_funnel(spark, awkward), "outcome", "holds")
    )
    counts_df = bib_hold_counts(spark, awkward).union(
        volume_hold_counts(spark, awkward)
    )
    assert funnel["counted"] == sum(values(counts_df, "count_active_holds"))


def test_uncatalogued_title_demand_includes_volume_holds(library, run):
    title = library.title("s", catalogued=None)
    patron = library.patron(255)
    library.hold(title, None, patron_record_id=patron)
    library.hold(title, NOW, patron_record_id=None)
    library.hold(library.volume(title), ago(days=3), patron_record_id=patron)
    library.hold(title, ago(days=9), is_frozen=True)
    library.order(title, (2, "main"))
    library.title(holds=1)
    expected = [(title, "s", 3, 1, ago(days=3), 2)]
    assert sorted_rows(run(exclusions.uncatalogued_title_demand)) == expected


def test_in_transit_copy_is_stale_at_sixty_calendar_days(library, run):
    title = library.title(holds=2)
    cutoff = NOW.replace(month=7, day=1, hour=0)
    stale = library.copy(library.title(), title, status="t", updated=cutoff)
    undated = library.copy(status="t", updated=None)
    library.copy(title, status="t", updated=cutoff.replace(day=2, second=1))
    library.copy(title, status="t", suppressed=True)
    expected = [(stale, "main", 60, title, 2), (undated, "main", None, None, 0)]
    assert sorted_rows(run(copies.stale_in_transit_copies)) == expected


def test_counts_copies_by_first_matching_status(library, run):
    title = library.title(None)
    library.add("bib_record_item_record_link", title, library.record("i"))
    library.copy(title, suppressed=None, status="t")
    library.copy(title, title)
    library.copy(title, status="t", updated=NOW)
    library.copy(title, status="t")
    library.copy(title, status=None)
    library.copy(library.record("b"))
    assert sorted_rows(run(copies.copy_status_by_material)) == [
        (None, 6, 1, 1, 2, 1, 1)
    ]


def test_distinguishes_null_unknown_and_deleted_references(library, run):
    for record in (None, 5, 5, 6, library.record("b", deleted=NOW), library.title()):
        library.hold(record)
    audit = {
        row[:2]: row[2:] for row in sorted_rows(run(integrity.orphan_reference_audit))
    }
    assert len(audit) == 16
    assert audit["hold_request", "record_id"] == (6, 1, 3, 2, 1)
    assert audit["hold_request", "patron_record_id"] == (6, 0, 0, 0, 0)
    assert audit["varfield", "record_id"] == (0, 0, 0, 0, 0)


def test_lists_ambiguous_parent_titles_in_numeric_order(library, run):
    volume = library.volume(100, 9, 20, 9, None, holds=2)
    copy = library.copy(1, 2)
    library.copy(3, 3)
    expected = [("item", copy, 2, 1, "2", 0), ("volume", volume, 3, 9, "20,100", 2)]
    assert sorted_rows(run(links.ambiguous_parent_links)) == expected


def test_flags_shortages_masked_by_duplicate_links(library, run):
    masked = library.title(holds=4)
    reported = library.title(holds=7)
    for title in (masked, reported):
        library.copy(title, title)
    library.title(copies=2, holds=4)
    expected = [(masked, "b", 4, 2, 1, True), (reported, "b", 7, 2, 1, False)]
    assert sorted_rows(run(links.inflated_copy_counts)) == expected


def test_checks_volume_copy_links_for_every_parent_title(library, run):
    first_title = library.title()
    second_title = library.title()
    volume = library.volume(first_title, second_title, second_title)
    partly_linked = library.copy(first_title, volume=volume)
    unlinked = library.copy(volume=volume, status="m")
    assert sorted_rows(run(links.volume_copies_missing_from_title)) == [
        (first_title, volume, unlinked, False, 0),
        (second_title, volume, partly_linked, True, 1),
        (second_title, volume, unlinked, False, 0),
    ]


def test_deduplication_keeps_earliest_hold_per_patron_and_record(library, run):
    timestamps = (None, ago(seconds=-1.9), NOW, NOW)
    undated, later, earliest, tied = (
        library.hold(7, ts, patron_record_id=8) for ts in timestamps
    )
    library.holds(7, 2, patron_record_id=None)
    expected = [
        (undated, 8, 7, earliest, None),
        (later, 8, 7, earliest, 1),
        (tied, 8, 7, earliest, 0),
    ]
    assert sorted_rows(run(holds.duplicate_patron_holds)) == expected


def test_lapsed_patron_thresholds_are_exclusive(library, run):
    title, owed = library.title(), Decimal("1.50")
    at_thresholds = library.patron(
        expiration_date_gmt=NOW, block_until_date_gmt=NOW, activity_gmt=ago(days=365)
    )
    expired = library.patron(expiration_date_gmt=ago(seconds=1), owed_amt=owed)
    inactive = library.patron(
        block_until_date_gmt=ago(seconds=-1), activity_gmt=ago(days=365.1)
    )
    for patron in (at_thresholds, expired, inactive):
        library.hold(title, patron_record_id=patron)
    library.hold(library.volume(title), patron_record_id=expired)
    assert sorted_rows(run(holds.holds_of_lapsed_patrons)) == [
        (expired, "main", owed, True, False, False, 2, 1),
        (inactive, "main", None, False, True, True, 1, 1),
    ]


def test_flags_order_totals_that_differ_from_branch_line_sum(library, run):
    library.order(1, (3, "multi"), (1, "main"), (2, "MULTI"), (9, None))
    library.order(1, (3, "main"))
    mismatched = library.order(1, (3, "multi"), (1, "a"), (None, "b"))
    library.receive(total_only := library.order(1, (2, "multi")))
    expected = [(mismatched, 3, 1, 2, False), (total_only, 2, 0, 0, True)]
    assert sorted_rows(run(orders.multi_order_reconciliation)) == expected


def test_flags_received_orders_without_active_copies(library, run):
    unstocked = library.title(holds=2)
    stocked = library.title(copies=1, holds=1)
    library.copy(unstocked, unstocked, status="m")
    order = library.order(unstocked)
    for received_at in (ago(days=9), ago(hours=13), None):
        library.receive(order, received_at)
    library.receive(library.order(stocked))
    library.order(library.title(holds=1))
    expected = [(unstocked, 2, 1, ago(hours=13), 1, 1)]
    assert sorted_rows(run(orders.received_without_copies)) == expected


def test_any_baseline_hold_counts_as_order_demand(library, run):
    no_demand = library.title(None, copies=1)
    in_demand = library.title()
    for title in (no_demand, in_demand, library.title(catalogued=None)):
        library.order(title, (2, "main"))
    library.hold(no_demand, is_frozen=True)
    library.hold(library.copy(in_demand), patron_record_id=None)
    assert sorted_rows(run(orders.orders_without_demand)) == [(no_demand, None, 2, 1)]
