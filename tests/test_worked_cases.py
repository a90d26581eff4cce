"""Test diagnostics, purchasing scenarios and backlog reports against hand-calculated results."""

from datetime import timedelta

from holdshelf.insights import backlog, patrons
from holdshelf.plans import diagnostics
from holdshelf.purchasing import budget, scenarios
from tests.support.compare import values
from tests.support.library import NOW, ago, display_key_of


def test_holds_on_unknown_records_are_counted_only_in_all_levels(library, run):
    title = library.title(holds=2)
    library.hold(library.copy(title))
    library.hold(5)
    library.title(catalogued=None, holds=1)
    assert set(values(run(diagnostics.holds_by_record_type), "*")) == {
        ("main", "b", 2, 2),
        ("all_levels", "b", 2, 2),
        ("all_levels", "i", 1, 1),
        ("all_levels", None, 0, 1),
    }


def test_linked_record_counts_ignore_status_and_sort_null_title_last(library, run):
    library.volume(holds=1)
    title = library.title(holds=2)
    library.copy(title, title, status="m")
    library.add("bib_record_item_record_link", title, None)
    library.volume(title, holds=1)
    key = display_key_of(title).removesuffix("a")
    expected = [
        (title, key, "b", 2, 1),
        (title, key, "j", 2, 1),
        (None, None, "j", 0, 0),
    ]
    assert values(run(diagnostics.linked_record_counts), "*") == expected


def test_volume_hold_appears_once_per_label(library, run):
    title = library.title(holds=1)
    labelled = library.volume(title)
    unlabelled = library.volume(title)
    for tag, label in (("v", "v.1"), ("v", "v.1"), ("V", "v.2")):
        library.add("varfield", labelled, tag, label)
    labelled_hold = library.hold(labelled)
    unlabelled_hold = library.hold(unlabelled)
    library.volume(5, holds=1)
    expected = [(labelled_hold, labelled, display_key_of(title), "v.1")] * 2
    expected += [(unlabelled_hold, unlabelled, display_key_of(title), None)]
    assert sorted(values(run(diagnostics.volume_hold_labels), "*")) == expected


def test_copies_to_buy_is_minimum_needed_to_meet_threshold(library, run):
    book = library.title(copies=1, holds=10)
    film = library.title("g", holds=9)
    library.order(book, (1, "main"))
    library.title(copies=2, holds=6)
    expected = [(book, book, "b", 10, 2, 3, 2), (film, film, "b", 9, 0, 9, 1)]
    assert sorted(values(run(budget.copies_to_buy), "*")) == expected


def test_fewer_titles_are_reported_as_threshold_increases(library, run):
    library.title(copies=2, holds=3)
    library.title(copies=1, holds=3)
    library.title(holds=9)
    expected = [("a", 1, 2, 2, 6, 1), ("a", 2, 2, 1, 3, 0.5)]
    expected += [("a", threshold, 2, 0, 0, 0) for threshold in range(3, 13)]
    assert sorted(values(run(scenarios.threshold_sensitivity), "*")) == expected


def test_demand_rules_control_whether_frozen_and_delayed_holds_count(library, run):
    frozen, delayed, ready = (library.title(copies=1, holds=3) for _ in range(3))
    library.hold(frozen, is_frozen=None)
    library.hold(delayed, ago(days=1), delay_days=2)
    library.hold(ready, ago(days=2), delay_days=2)
    assert sorted(values(run(scenarios.ratio_under_demand_rules), "*")) == [
        (rule, title, 4, 1, 4, title != frozen)
        for rule, titles in (
            ("ready_only", [ready]),
            ("standard", [delayed, ready]),
            ("with_frozen", [frozen, delayed, ready]),
        )
        for title in titles
    ]


def test_combined_title_volume_and_item_holds_flag_unreported_shortage(library, run):
    unreported = library.title(holds=2)
    no_copies = library.title(holds=1)
    library.volume(unreported, holds=1)
    library.hold(library.copy(unreported))
    expected = [(unreported, 2, 1, 1, 1, 4, True), (no_copies, 1, 0, 0, 0, None, False)]
    assert sorted(values(run(scenarios.title_demand_all_levels), "*")) == expected


def test_top_titles_per_branch_rank_by_patron_count_then_hold_count(library, run):
    one_hold = [library.title(holds=1) for _ in range(9)]
    repeat = library.title()
    popular = library.title(holds=1)
    library.holds(repeat, 9, patron_record_id=library.patron())
    library.volume(popular, holds=1)
    expected = [
        (popular, 2, 2, 0.1),
        (repeat, 1, 9, 0.45),
        *[(t, 1, 1, 0.05) for t in one_hold[:8]],
    ]
    ranking = sorted(values(run(backlog.top_titles_per_branch), "*"))
    assert ranking == [("main", rank, *row) for rank, row in enumerate(expected, 1)]


def test_age_bucket_upper_bounds_are_inclusive(library, run):
    title = library.title(None)
    patron = library.patron()
    for placed in (
        ago(days=-1),
        ago(days=30),
        ago(days=30.1),
        ago(days=365),
        ago(days=366),
        None,
    ):
        library.hold(title, placed, patron_record_id=patron)
    levels = {
        "library_material": "main",
        "library": "main",
        "material": None,
        "total": None,
    }
    expected = {
        (level, branch, None, 6, 1, 2, 1, 1, 1, 1) for level, branch in levels.items()
    }
    assert set(values(run(backlog.hold_age_cube), "*")) == expected


def test_wait_percentiles_are_not_interpolated(library, run):
    title = library.title()
    for days in (-1, *range(1, 10), 55):
        library.hold(title, ago(days=days, hours=23))
    assert values(run(backlog.wait_percentiles), "*") == [
        ("a", "b", 10, 10, 5, 9, 55, 55)
    ]


def test_daily_backlog_fills_date_gaps(library, run):
    title = library.title()
    for placed in (ago(days=7), ago(days=7), ago(hours=-11), ago(hours=-12)):
        library.hold(title, placed)
    expected = [(2, 2, 2 / 7), *[(0, 2, 2 / 7)] * 6, (1, 3, 1 / 7)]
    assert sorted(values(run(backlog.daily_backlog), "*")) == [
        ("main", NOW.date() + timedelta(days), *row)
        for days, row in enumerate(expected, -7)
    ]


def test_patron_hold_summary_includes_all_holds_for_patron(library, run):
    patron = library.patron(255)
    library.hold(1, ago(days=90), patron_record_id=patron, is_frozen=True)
    library.hold(1, ago(days=91), patron_record_id=patron, pickup_location_code="West")
    library.hold(
        None, None, patron_record_id=patron, delay_days=1, pickup_location_code=None
    )
    library.hold(1, patron_record_id=None)
    assert values(run(patrons.patron_hold_summary), "*") == [
        (patron, 255, 3, 1, 1, 1, 1, "West")
    ]
