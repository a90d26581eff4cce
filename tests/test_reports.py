"""Tests for the baseline, hold counts and staff reports against hand-calculated results."""

from datetime import datetime

import pytest

from holdshelf import DEFAULT_POLICY, HoldsPolicy, SourceTables
from holdshelf.plans.baseline import (
    baseline_holds,
    baseline_holds_all_levels,
    preview_holds,
)
from holdshelf.plans.counts import bib_hold_counts, build_counts, volume_hold_counts
from holdshelf.plans.diagnostics import hold_delay_status, linked_record_counts
from holdshelf.plans.reports import (
    bib_ratio_report,
    holds_without_active_copies,
    remaining_holds,
    report_unfilled,
    unfilled_holds,
    volume_ratio_report,
)
from holdshelf.plans.supply import active_copies_by_bib
from holdshelf.sources.schemas import VOLUME
from tests.support.compare import assert_matches_definition, values
from tests.support.library import ago, display_key_of

REPORT_COUNT_COLUMNS = (
    "count_active_holds",
    "count_active_copies",
    "count_copies_on_order",
)


def test_reports_only_ratios_strictly_above_material_threshold(library, run):
    thresholds = {"G": 3, "a": 3, "g": 9, "g ": 3, "i": 6, "j": 6, "q": 6}
    for material, threshold in thresholds.items():
        library.title(material, copies=1, holds=threshold)
        library.title(material, copies=1, holds=threshold + 1)
    expected = [
        (material, threshold + 1.0) for material, threshold in thresholds.items()
    ]
    assert values(run(bib_ratio_report), "bcode2", "ratio_holds_to_copies") == expected


def test_ratio_has_double_precision(library, run):
    title = library.title(copies=3, holds=10)
    report_df = run(bib_ratio_report)
    assert values(report_df, "bib_num", "ratio_holds_to_copies") == [
        (display_key_of(title), 10 / 3)
    ]


def test_periodicals_and_null_materials_are_in_baseline_but_not_counts(library, run):
    for material in ("s", "n", None):
        library.title(material, copies=1, holds=20)
    assert run(baseline_holds).count() == 60
    assert run(bib_hold_counts).count() == 0


def test_baseline_excludes_holds_with_true_or_null_flags(library, run):
    title = library.title()
    for flag in ("is_ir", "is_ill", "is_frozen"):
        library.hold(title, **{flag: True})
        library.hold(title, **{flag: None})
    assert run(baseline_holds_all_levels).count() == 0


def test_patron_type_filters_counts_but_not_baseline(library, run):
    mixed_title = library.title(copies=1)
    inactive_title = library.title()
    for patron in (library.patron(196), library.patron(4), library.patron(None), 12345):
        library.hold(mixed_title, patron_record_id=patron)
    library.holds(inactive_title, 5, patron_record_id=library.patron(4))
    assert run(baseline_holds).count() == 9
    assert values(run(bib_hold_counts).sort("record_id"), *REPORT_COUNT_COLUMNS) == [
        (1, 1, None),
        (0, 0, None),
    ]
    assert run(holds_without_active_copies).count() == 0


def test_baseline_drops_uncatalogued_titles_but_keeps_unmatched_titles(library, run):
    library.volume(library.title(catalogued=None, holds=1), holds=1)
    library.volume(holds=1)
    library.volume(404, holds=1)
    assert values(run(baseline_holds).sort("id"), "bib_record_id") == [None, 404]
    assert run(volume_hold_counts).count() == 0


def test_record_with_multiple_titles_resolves_to_min_title_id(library, run):
    first_title = library.title()
    second_title = library.title()
    library.volume(second_title, first_title, first_title, None, holds=1)
    library.hold(library.copy(second_title, first_title))
    assert values(run(baseline_holds_all_levels), "bib_record_id") == [
        first_title,
        first_title,
    ]


def test_only_all_levels_baseline_includes_copies_and_unknown_records(
    spark, library, run
):
    title = library.title()
    library.hold(library.copy(title))
    library.hold(404)
    run(baseline_holds)
    run(baseline_holds_all_levels)
    assert spark.table("baseline_holds").count() == 0
    all_levels_df = spark.table("baseline_holds_all_levels").sort("id")
    assert values(all_levels_df, "record_type_code", "bib_record_id") == [
        ("i", title),
        (None, None),
    ]


def test_downstream_reports_can_reuse_session_baseline(spark, sample, awkward):
    baseline_holds(spark, sample)
    baseline_holds(spark, awkward)
    baseline_df = spark.table("baseline_holds")
    tables = SourceTables.from_folder(spark, awkward)
    assert_matches_definition(
        report_unfilled(baseline_df, DEFAULT_POLICY), awkward, "unfilled_holds"
    )
    counts_df = build_counts(tables, DEFAULT_POLICY, [VOLUME], baseline_df)
    assert_matches_definition(counts_df, awkward, "volume_hold_counts")


def test_preview_applies_limit_after_filters(library, run):
    library.title(catalogued=None, holds=3)
    holds = library.holds(library.title(), 3)
    assert values(run(preview_holds, rows=2), "id") == holds[:2]


def test_active_copy_criteria(library, run):
    title = library.title()
    for status in "-!bp(@)_=+m":
        library.copy(title, status=status)
    library.copy(title, suppressed=True)
    library.copy(title, suppressed=None)
    library.copy(title, status="t", updated=None)
    library.add("item_record", 404, False, "-")
    library.add("bib_record_item_record_link", title, 404)
    assert values(run(active_copies_by_bib), "count_active_copies") == [10]
    library.copy(title, title)
    assert values(run(active_copies_by_bib), "count_active_copies") == [12]


@pytest.mark.parametrize(
    ("as_of", "last_too_old"),
    [
        (datetime(2019, 9, 1, 12), datetime(2019, 7, 2)),
        (datetime(2019, 3, 1), datetime(2019, 1, 2)),
    ],
)
def test_in_transit_cutoff_uses_calendar_age(library, run, as_of, last_too_old):
    stale_title = library.title()
    recent_title = library.title()
    library.copy(stale_title, status="t", updated=last_too_old)
    library.copy(recent_title, status="t", updated=last_too_old.replace(microsecond=1))
    assert values(
        run(active_copies_by_bib, DEFAULT_POLICY.at(as_of)), "bib_record_id"
    ) == [recent_title]


def test_branch_order_lines_count_until_first_receipt(library, run):
    title = library.title(copies=1, holds=13)
    order = library.order(title, (2, "main"), (1, "east"), (3, "multi"), (5, None))
    columns = ("count_copies_on_order", "total_count_copies", "ratio_holds_to_copies")
    assert values(run(bib_ratio_report), *columns) == [(3, 4, 3.25)]
    library.receive(order)
    assert values(run(bib_hold_counts), "count_copies_on_order") == [None]
    assert values(run(bib_ratio_report), *columns) == [(0, 1, 13.0)]


def test_title_orders_count_toward_every_volume(library, run):
    title = library.title()
    library.volume(title, holds=1)
    library.volume(title, holds=1)
    library.order(title, (2, "main"))
    assert values(run(volume_hold_counts), *REPORT_COUNT_COLUMNS) == [(1, 0, 2)] * 2


def test_titles_without_copies_are_reported_separately(library, run):
    library.title(holds=10)
    library.order(library.title(holds=10), (1, "main"))
    library.order(library.title(holds=10, copies=1), (-1, "main"))
    assert run(bib_ratio_report).count() == 0
    assert sorted(
        values(run(holds_without_active_copies), "count_copies_on_order")
    ) == [0, 1]


def test_title_and_volume_holds_are_counted_separately(library, run):
    title = library.title(holds=4)
    volume = library.volume(title, holds=4)
    library.copy(title, volume=volume)
    assert values(run(bib_ratio_report), "ratio_holds_to_copies") == [4.0]
    assert values(run(volume_ratio_report), "ratio_holds_to_copies") == [4.0]
    assert values(run(remaining_holds), "record_id") == [volume] * 4


def test_volume_report_has_one_row_per_label_sorted_by_title(library, run):
    first_title = library.title()
    second_title = library.title()
    labelled = library.volume(second_title, holds=4)
    unlabelled = library.volume(first_title, holds=4)
    library.copy(volume=labelled)
    library.copy(volume=unlabelled)
    library.add("varfield", labelled, "v", "v.1")
    library.add("varfield", labelled, "v", "v.1")
    library.add("varfield", unlabelled, "x", "a note")
    expected = [(display_key_of(unlabelled), None)] + [
        (display_key_of(labelled), "v.1")
    ] * 2
    assert values(run(volume_ratio_report), "vol_num", "vol") == expected


def test_hold_is_unfilled_strictly_after_ninety_days(library, run):
    title = library.title()
    library.hold(title, ago(days=90))
    library.hold(title, None)
    library.hold(title, ago(days=90, seconds=1), delay_days=None)
    for delay in (9, 10, 2**31 - 1, -(2**31)):
        library.hold(title, ago(days=100), delay_days=delay)
    actual = values(
        run(unfilled_holds).sort("id"), "days_waiting", "unfilled_after_delay"
    )
    assert actual == [(90, True), (100, True), (100, False), (100, False), (100, True)]


def test_delay_expiry_is_inclusive_and_false_without_delay(library, run):
    title = library.title(holds=1)
    patron = library.patron()
    for delay in (0, 10, 11, None, 2**31 - 1, 1):
        library.hold(title, ago(days=10), delay_days=delay, patron_record_id=patron)
    delays_df = run(hold_delay_status, patron_id=patron, rows=5)
    assert values(delays_df, "past_not_wanted_before") == [
        False,
        True,
        False,
        False,
        False,
    ]


def test_custom_policy_overrides_defaults(library, run):
    title = library.title("s")
    library.copy(title, status="x")
    library.holds(title, 2, patron_record_id=library.patron(4))
    policy = HoldsPolicy(
        active_patron_types=(4,),
        circulating_statuses=("x",),
        excluded_materials=(),
        ratio_thresholds={},
        default_threshold=1,
    )
    assert run(bib_ratio_report).count() == 0
    assert values(run(bib_ratio_report, policy), "bib_record_id") == [title]


def test_reports_are_sorted(spark, sample):
    titles = values(bib_ratio_report(spark, sample), "bcode2", "bib_record_id")
    assert titles == sorted(titles)
    linked_ids = values(linked_record_counts(spark, sample), "bib_record_id")
    assert linked_ids == [*sorted(linked_ids[:-1]), None]
