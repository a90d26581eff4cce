"""Test the hold outcome reports against hand-computed cases."""

from datetime import timedelta

import pytest

from holdshelf import SourceTables
from holdshelf.jobs.snapshots import SnapshotStore
from holdshelf.models.anomalies import ANOMALY_THRESHOLD
from holdshelf.outcomes.changes import snapshot_changes
from holdshelf.outcomes.fills import (
    fill_estimate_backtest,
    hold_outcome_rates,
    time_to_fill_curve,
)
from holdshelf.outcomes.reviews import evaluate_thresholds, unusual_activity_backtest
from tests.support.compare import assert_matches_definition, values
from tests.support.library import NOW, ago


def day(offset):
    return NOW.date() + timedelta(offset)


def test_snapshot_changes_are_classified_and_use_latest_valid_closure(library, run):
    unchanged, updated, closed, unlogged = library.holds(7, 4, patron_record_id=8)
    later_holds = library.export_again(closed, unlogged)
    later_holds[updated] |= {"record_id": None, "note": ""}
    library.rows["hold_request_later"].append(later_holds[unchanged] | {"id": 1})
    for outcome, days in (
        ("filled", 28),
        ("cancelled", 28),
        ("expired", 3),
        ("filled", 29),
    ):
        library.close(closed, outcome, days)
    library.close(unlogged, "FILLED", 1)
    library.close(updated, "filled", 1)
    assert sorted(values(run(snapshot_changes), "*")) == [
        (1, "placed", None, 7, 8, None, None),
        (updated, "changed", "record_id,note", None, 8, None, None),
        (closed, "gone", None, 7, 8, "cancelled", day(28)),
        (unlogged, "gone", None, 7, 8, "unknown", None),
    ]


def test_snapshot_changes_compares_two_stored_snapshots(spark, awkward, tmp_path):
    tables = SourceTables.of(spark, awkward)
    store = SnapshotStore(spark, str(tmp_path))
    store.export(tables.holds, day(0), batch_size=10_000)
    store.export(tables.later_holds, day(28), batch_size=10_000)
    tables_without_holds = tables.replacing(hold_request=tables.holds.limit(0))
    changes = snapshot_changes(spark, tables_without_holds, snapshots=store.path)
    assert_matches_definition(changes, awkward, "snapshot_changes")
    assert snapshot_changes(
        spark, tables, later_day=day(0), snapshots=store.path
    ).isEmpty()


def test_outcome_rates_group_holds_by_most_severe_problem(library, run):
    over_ratio_holds = library.holds(library.title(copies=1), 4, placed=ago(days=99))
    library.hold(library.title(), ago(days=99))
    library.hold(library.title(copies=1), ago(days=99))
    library.hold(library.title(copies=1))
    library.export_again(*over_ratio_holds[:3])
    library.close(over_ratio_holds[0], "filled", 1)
    library.close(over_ratio_holds[1], "cancelled", 1)
    waiting_metrics = (1, 0, 0, 0, 0, 1, 0, 0)
    assert sorted(
        values(run(hold_outcome_rates).drop("pickup_location_code"), "*")
    ) == [
        ("no_active_copy", *waiting_metrics),
        ("none", *waiting_metrics),
        ("over_ratio", 4, 1, 1, 0, 1, 1, 0.25, 0.25),
        ("unfilled", *waiting_metrics),
    ]


def test_hold_is_at_risk_only_during_its_observation_window(library, run):
    title = library.title()
    early, cancelled, late, unlogged, _ = library.holds(title, 5)
    older = library.hold(title, ago(days=10))
    library.export_again(early, cancelled, late, unlogged, older)
    for hold, days in ((early, 2), (late, 10), (older, 20)):
        library.close(hold, "filled", days)
    library.close(cancelled, "cancelled", 2)
    curve = sorted(values(run(time_to_fill_curve), "*"))
    assert curve == [
        ("a", 2, 4, 1, 0.75),
        ("a", 10, 3, 1, pytest.approx(0.5)),
        ("a", 30, 1, 1, 0),
    ]


def test_backtest_compares_estimated_and_actual_fill_dates(library, run):
    on_time, late, cancelled, _, _ = library.holds(library.title(copies=4), 5)
    library.export_again(on_time, late, cancelled)
    library.close(on_time, "filled", 0)
    library.close(late, "filled", 10)
    assert sorted(values(run(fill_estimate_backtest), "*")) == [
        ("on_shelf", 4, 1, 0, 0, 1, 0, 0, None, None),
        ("pull_list", 0, 4, 2, 1, 1, 1, 1, 3, 5),
    ]


def test_higher_threshold_trades_recall_for_precision(spark):
    cases = [(0.5, "cleared"), (0.9, "abusive"), (1.0, "cleared"), (2.7, "automated")]
    cases += [(9.0, "pending"), (9.0, None)]
    rows = [(patron, *case) for patron, case in enumerate(cases)]
    df = spark.createDataFrame(rows, ["patron_record_id", "score", "verdict_code"])
    rates = evaluate_thresholds(df.drop("verdict_code"), df.drop("score"))
    assert sorted(values(rates, "*")) == [
        (0, 4, 2, 0.5, 1),
        (1, 2, 1, 0.5, 0.5),
        (2, 1, 1, 1, 0.5),
    ]


def test_anomaly_precision_exceeds_twice_the_base_rate(spark, sample):
    precision = dict(
        values(unusual_activity_backtest(spark, sample), "threshold", "precision")
    )
    assert precision[ANOMALY_THRESHOLD] > 2 * precision[0]
