"""Test the pull list and fill dates against simulations, and other reports on hand-built cases."""

import heapq
from itertools import pairwise, product

import pytest

from holdshelf.fulfilment.fill_dates import LoanTimes, hold_fill_date_estimate
from holdshelf.fulfilment.pull_list import (
    allocate_copies_to_holds,
    item_holds_on_inactive_copies,
)
from holdshelf.fulfilment.queues import ratio_breach_dates
from holdshelf.fulfilment.recalls import overdue_loan_recalls
from holdshelf.fulfilment.substitutes import substitute_titles
from holdshelf.fulfilment.transfers import branch_supply_gap, plan_transfers
from tests.support.brute_force import match_sequentially
from tests.support.compare import get_definition_rows, run_sql, values
from tests.support.library import NOW, ago


def test_pull_list_matches_sequential_allocation(spark, source):
    copies = get_definition_rows(source, "active_copies")
    shelved_ids = {
        copy["item_record_id"] for copy in copies if copy["item_status_code"] == "-"
    }
    candidates = [(("i", copy), copy) for copy in shelved_ids]
    for level, parent in (("b", "bib"), ("j", "volume")):
        links = run_sql(source, f"FROM {parent}_record_item_record_link").to_pylist()
        candidates += [
            ((level, row[f"{parent}_record_id"]), row["item_record_id"])
            for row in links
        ]
    active_patron_ids = {
        patron["patron_record_id"]
        for patron in get_definition_rows(source, "active_patrons")
    }
    holds = get_definition_rows(source, "baseline_holds_all_levels")
    holds.sort(
        key=lambda hold: (hold["placed_gmt"] is None, hold["placed_gmt"], hold["id"])
    )
    requests = {
        hold["id"]: (hold["record_type_code"], hold["record_id"])
        for hold in holds
        if hold["patron_record_id"] in active_patron_ids
    }
    assignments = match_sequentially(
        requests.items(), [pair for pair in candidates if pair[1] in shelved_ids]
    )

    pull_list_df = allocate_copies_to_holds(spark, source)
    actual = values(
        pull_list_df, "id", "record_type_code", "record_id", "item_record_id"
    )
    assert sorted(actual) == sorted(
        (hold, *requests[hold], copy) for hold, copy in assignments.items()
    )
    assert {level for _, level, _, _ in actual} == {"b", "j", "i"}


def days_ahead(estimates_df):
    fill_dates = values(estimates_df.sort("id"), "estimated_fill_date")
    return [fill_date and (fill_date - NOW.date()).days for fill_date in fill_dates]


@pytest.mark.parametrize("order_days", [19, 65])
def test_fill_dates_match_loan_cycle_simulation(library, run, order_days):
    library.receive(library.record("o", created=ago(days=order_days)), NOW)
    expected = []
    for on_shelf, off_shelf, on_order in product([0, 1, 3], repeat=3):
        title = library.title(copies=on_shelf, holds=29)
        for _ in range(off_shelf):
            library.copy(title, status="!")
        library.order(title, (on_order, "main"))
        wait_days = sorted([2] * on_shelf + [14] * off_shelf + [order_days] * on_order)
        expected += [
            heapq.heapreplace(wait_days, wait_days[0] + 28) if wait_days else None
            for _ in range(29)
        ]
    assert days_ahead(run(hold_fill_date_estimate)) == expected


def test_fill_dates_respect_sharing_loans_orders_delays_and_expiry(library, run):
    library.receive(library.record("o", created=ago(days=50)), ago(days=40))
    expected = []

    def add_hold_case(record, days, basis, expires_first=False, **columns):
        library.hold(record, **columns)
        expected.append((days, basis, expires_first))

    # Copy-, volume- and title-level holds compete for the same copy.
    volume = library.volume(title := library.title())
    add_hold_case(library.copy(title, volume=volume), 2, "pull_list")
    add_hold_case(volume, 30, "on_shelf")
    add_hold_case(title, 58, "on_shelf")
    # Expired holds are skipped, and later holds can be filled before a delayed hold.
    title = library.title(copies=1)
    for _ in range(3):
        add_hold_case(
            title, None, "expired", True, placed=ago(days=99), expires_gmt=ago(days=30)
        )
    add_hold_case(title, 114, "on_shelf", placed=ago(days=7), delay_days=100)
    add_hold_case(title, 142, "on_shelf", placed=ago(days=6), delay_days=100)
    add_hold_case(title, 2, "pull_list")
    add_hold_case(title, 30, "on_shelf", True, expires_gmt=ago(days=-29))
    # Two volumes share the single copy on order for their title.
    library.order(title := library.title(), (1, "main"))
    add_hold_case(library.volume(title), 10, "on_order")
    add_hold_case(library.volume(title), 38, "on_order")
    # A copy on loan is assumed to be returned on its due date.
    library.lend(library.copy(title := library.title()), due=ago(days=-5))
    add_hold_case(title, 7, "on_loan")
    # Title-level holds skip the copy that has a long volume-level queue.
    library.copy(
        title := library.title(copies=1), volume=(volume := library.volume(title))
    )
    for record, num_cycles in ((volume, 8), (title, 3)):
        for cycle in range(num_cycles):
            add_hold_case(record, 2 + 28 * cycle, "on_shelf" if cycle else "pull_list")
    add_hold_case(library.title(), None, "no_copy", True, expires_gmt=ago(days=-500))

    estimates_df = run(hold_fill_date_estimate).sort("id")
    assert days_ahead(estimates_df) == [days for days, *_ in expected]
    assert values(estimates_df, "basis", "expires_first") == [
        row[1:] for row in expected
    ]


def test_estimates_cover_active_holds_without_double_booking_copies(spark, source):
    estimates = hold_fill_date_estimate(spark, source).collect()
    active_patron_ids = {
        patron["patron_record_id"]
        for patron in get_definition_rows(source, "active_patrons")
    }
    assert sorted(row.id for row in estimates) == sorted(
        hold["id"]
        for hold in get_definition_rows(source, "baseline_holds_all_levels")
        if hold["patron_record_id"] in active_patron_ids
        and hold["record_type_code"] in ("b", "j", "i")
    )
    estimated_or_expired_ids = {
        row.id for row in estimates if row.estimated_fill_date or row.basis == "expired"
    }
    positions = get_definition_rows(source, "hold_queue_positions")
    assert {
        row["id"] for row in positions if row["rounds_to_wait"] is not None
    } <= estimated_or_expired_ids
    loans = sorted(
        (r.item_record_id, r.estimated_fill_date) for r in estimates if r.item_record_id
    )
    gaps = {(b[1] - a[1]).days for a, b in pairwise(loans) if a[0] == b[0]}
    assert min(gaps) == LoanTimes().cycle_days


def test_recalls_overdue_copy_for_holds_at_every_level(library, run):
    title = library.title()
    borrower = library.patron()
    volume = library.volume(title)
    overdue = library.copy(title, title, volume=volume)
    due_today = library.copy(title)
    library.lend(overdue, ago(days=3), borrower)
    library.lend(due_today, ago(hours=12))
    library.lend(library.copy(title, status="m"), ago(days=3))
    library.lend(library.copy(library.title()), ago(days=3))
    library.hold(title, None)
    library.hold(overdue, ago(days=1))
    earliest_hold = library.hold(volume, ago(days=2))
    assert values(run(overdue_loan_recalls), "*") == [
        (overdue, borrower, "main", 3, 3, earliest_hold)
    ]


def test_replacement_for_inactive_copy_prefers_pickup_branch(library, run):
    title = library.title()
    missing, other_branch, same_branch = (
        library.copy(title, **c) for c in ({"status": "m"}, {"at": "x"}, {})
    )
    first_hold = library.hold(missing)
    second_hold = library.hold(missing, pickup_location_code=None)
    library.hold(same_branch)
    orphan_hold = library.hold(metadata_only_copy := library.record("i"))
    assert sorted(values(run(item_holds_on_inactive_copies), "*")) == [
        (first_hold, missing, title, "m", 2, same_branch),
        (second_hold, missing, title, "m", 2, other_branch),
        (orphan_hold, metadata_only_copy, None, None, 0, None),
    ]


def test_ratio_breach_starts_at_first_hold_over_threshold(library, run):
    title = library.title(copies=1)
    library.hold(title, None)
    breaching_hold = library.hold(title, ago(days=4, hours=23))
    library.holds(title, 3, placed=ago(days=9))
    library.title(copies=1, holds=3)
    assert values(run(ratio_breach_dates), "*") == [
        (title, 3, breaching_hold, ago(days=4, hours=23), 4)
    ]


def test_supply_gap_is_holds_minus_shelved_copies_per_branch(library, run):
    title = library.title(copies=1, holds=3)
    library.hold(title, pickup_location_code=None)
    library.copy(title, title, at="east")
    library.copy(title, status="!")
    library.title(copies=1)
    gaps = sorted(values(run(branch_supply_gap), "*"))
    assert gaps == [(title, "east", 0, 1, -1), (title, "main", 3, 1, 2)]


def test_transfers_match_largest_surplus_to_largest_shortage(spark):
    gaps = [
        (1, "a", -3),
        (1, "b", -4),
        (1, "c", 4),
        (1, "d", 2),
        (1, "e", 2),
        (2, "a", 5),
    ]
    gaps_df = spark.createDataFrame(
        gaps, "bib_record_id long, location_code string, gap long"
    )
    expected = [(1, "a", "d", 2), (1, "a", "e", 1), (1, "b", "c", 4)]
    assert sorted(values(plan_transfers(gaps_df), "*")) == expected


def test_deduplicates_substitutes_matching_multiple_names(library, run):
    def add_named_title(names, *args, **kwargs):
        title = library.title(*args, **kwargs)
        for name in names:
            library.add("varfield", title, "t", name)
        return title

    requested_title = add_named_title("ABC", holds=2)
    for names in ("a", "a", "ab", "abc", "bc"):
        add_named_title(names, "g", copies=3)
    same_material = add_named_title("c", copies=1)
    add_named_title("c", copies=1)
    add_named_title("d", copies=9)
    assert values(run(substitute_titles), "*") == [
        (requested_title, 2, 7, same_material, True, 1)
    ]
