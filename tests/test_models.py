"""Evaluate the models on held-out data and check for data leakage."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, count

from holdshelf import DEFAULT_POLICY, SourceTables
from holdshelf.functions.dates import timestamp_lit
from holdshelf.models.anomalies import unusual_patron_activity
from holdshelf.models.forecast import (
    PAST_SPANS,
    forecast_week,
    title_demand_forecast,
    validation_error,
)
from holdshelf.models.recommendations import (
    split_train_test_pairs,
    title_recommendations,
)
from holdshelf.models.segments import patron_segments
from holdshelf.models.wait_risk import (
    FEATURES,
    build_record_features,
    long_wait_risk,
    compute_validation_auc,
)
from holdshelf.plans.baseline import active_holds, get_waiting_holds
from holdshelf.sources.workspace import materialize_with_metrics
from tests.support.brute_force import group_by_key
from tests.support.compare import assert_same_rows, get_definition_rows, values
from tests.support.library import ago

CUTOFF = datetime(2019, 8, 25)


def test_wait_risk_scores_every_hold_on_held_out_titles(spark, source, sample):
    scores = long_wait_risk(spark, source).toPandas()
    expected = [
        (hold["id"], hold["bib_record_id"], hold["placed_gmt"] < ago(days=90))
        for hold in get_definition_rows(source, "baseline_holds")
        if hold["placed_gmt"]
        and hold["bib_record_id"]
        and hold["bib_record_id"] % 5 == 0
    ]
    assert sorted(row[:3] for row in scores.itertuples(index=False)) == sorted(expected)
    assert scores.risk.between(0, 1).all()
    if source == sample:
        ranks = scores.risk.rank()[scores.is_unfilled]
        auc = (ranks.mean() - (len(ranks) + 1) / 2) / (len(scores) - len(ranks))
        assert auc >= 0.7


def test_wait_risk_ignores_labels_of_held_out_titles(library, run):
    titles = [library.title(copies=i % 3) for i in range(30)]
    for i, title in enumerate(titles):
        library.holds(title, 1 + i % 4, placed=ago(days=200 - 70 * (i % 3)))
    original_scores = run(long_wait_risk).select("id", "risk")
    for hold in library.rows["hold_request"]:
        if hold["record_id"] % 5 == 0:
            hold["placed_gmt"] = ago(days=1)
    assert original_scores.count() > 0
    assert_same_rows(run(long_wait_risk).select("id", "risk"), original_scores)


def test_risk_feature_validation_excludes_held_out_titles(spark, sample):
    tables = SourceTables.from_folder(spark, sample)
    # Once a session has observed metrics on a table, it can no longer be serialised with a model.
    features = build_record_features(tables, DEFAULT_POLICY)
    records, _ = materialize_with_metrics(features, "records", count("*"))
    auc = compute_validation_auc(records, FEATURES, DEFAULT_POLICY)
    train_df = records.where("bib_record_id % 5 != 0")
    assert compute_validation_auc(train_df, FEATURES, DEFAULT_POLICY) == pytest.approx(
        auc, abs=1e-4
    )
    assert auc > compute_validation_auc(records, ["level"], DEFAULT_POLICY) + 0.1


def test_forecast_beats_previous_week_baseline(spark, source, sample):
    weekly_counts = defaultdict(Counter)
    for hold in get_definition_rows(source, "baseline_holds"):
        if hold["placed_gmt"] and hold["bib_record_id"]:
            weekly_counts[hold["bib_record_id"]][
                (hold["placed_gmt"] - CUTOFF) // timedelta(days=7)
            ] += 1
    expected = [
        (title, counts[-1], counts[0])
        for title, counts in weekly_counts.items()
        if min(counts) < 0
    ]
    rows = values(title_demand_forecast(spark, source), "*")
    assert sorted(row[:3] for row in rows) == sorted(expected)
    _, previous, actual, forecast = np.array(rows).T
    assert np.isfinite(forecast).all() and (forecast >= 0).all()
    if source == sample:
        assert abs(forecast - actual).mean() < 0.97 * abs(previous - actual).mean()


def test_forecast_uses_only_holds_before_cutoff(spark, sample):
    holds = get_waiting_holds(SourceTables.from_folder(spark, sample))
    past_holds = holds.where(col("placed_gmt") < timestamp_lit(CUTOFF))
    forecasts = [
        forecast_week(df, CUTOFF).drop("actual_holds") for df in (holds, past_holds)
    ]
    assert_same_rows(*forecasts)


def test_lookback_window_validation_uses_only_holds_before_cutoff(spark, sample):
    holds = get_waiting_holds(SourceTables.from_folder(spark, sample))
    past_holds = holds.where(col("placed_gmt") < timestamp_lit(CUTOFF))
    error = validation_error(holds, CUTOFF, PAST_SPANS)
    assert error > 0 and validation_error(
        past_holds, CUTOFF, PAST_SPANS
    ) == pytest.approx(error)


def expected_train_test_pairs(source):
    first_ids = {}
    for hold in sorted(
        get_definition_rows(source, "active_holds"), key=lambda hold: hold["id"]
    ):
        if hold["bib_record_id"]:
            first_ids.setdefault(
                (hold["patron_record_id"], hold["bib_record_id"]), hold["id"]
            )
    patron_counts = Counter(title for _, title in first_ids)
    num_patrons = len(group_by_key(first_ids))
    pairs = [
        (patron, title)
        for patron, title in first_ids
        if patron_counts[title] * 4 <= num_patrons
    ]
    titles = group_by_key(pairs)
    latest_titles = dict(pairs)
    test_pairs = {
        (patron, title)
        for patron, title in latest_titles.items()
        if len(titles[patron]) >= 3
    }
    return set(pairs) - test_pairs, test_pairs


def test_split_holds_out_latest_title_of_patrons_with_at_least_three(spark, source):
    train_pairs, test_pairs = expected_train_test_pairs(source)
    holds = active_holds(SourceTables.from_folder(spark, source), DEFAULT_POLICY)
    expected = [(*pair, pair in test_pairs) for pair in train_pairs | test_pairs]
    assert sorted(
        values(split_train_test_pairs(holds).drop("first_id"), "*")
    ) == sorted(expected)


def test_recommendations_exclude_known_titles_and_beat_popularity_baseline(
    spark, source, sample
):
    train_pairs, test_pairs = expected_train_test_pairs(source)
    known_titles = group_by_key(train_pairs)
    patron_counts = Counter(title for _, title in train_pairs)
    rows = title_recommendations(spark, source).collect()
    recommendations = group_by_key((row[0], row[1:]) for row in rows)
    assert recommendations.keys() == known_titles.keys()
    for patron, entries in recommendations.items():
        ranks, titles, scores = zip(*sorted(entries), strict=True)
        assert (
            ranks == tuple(range(1, 11))
            and len(set(titles) - known_titles[patron]) == 10
        )
        assert all(title in patron_counts for title in titles)
        assert list(scores) == sorted(scores, reverse=True)
    if source == sample:
        popular = sorted(
            patron_counts, key=lambda title: (-patron_counts[title], title)
        )[:100]
        baseline_hits = sum(
            t in [x for x in popular if x not in known_titles[p]][:10]
            for p, t in test_pairs
        )
        hits = test_pairs & {(row.patron_record_id, row.bib_record_id) for row in rows}
        assert len(hits) >= 2 * baseline_hits


def test_recommends_all_other_titles_when_catalog_is_small(library, run):
    for _ in range(5):
        library.title(holds=1)
    ranks = values(run(title_recommendations), "recommendation_rank")
    assert Counter(ranks) == {1: 5, 2: 5, 3: 5, 4: 5}


def test_segments_explain_most_of_the_variance(spark, source):
    patrons = patron_segments(spark, source).toPandas().set_index("patron_record_id")
    expected = get_definition_rows(source, "patron_hold_summary")
    assert len(patrons) == len(expected)
    for row in expected:
        ratios = [
            row[f"{kind}_holds"] / row["holds"] for kind in ("frozen", "delayed", "old")
        ]
        assert list(patrons.loc[row["patron_record_id"]])[:4] == [row["holds"], *ratios]

    features = patrons.drop(columns="segment").assign(holds=np.log1p(patrons.holds))
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(patrons.segment).transform("mean")
    assert set(patrons.segment) == set(range(6))
    assert (residuals**2).to_numpy().mean() <= 0.45
    assert (patrons.groupby(list(features)).segment.nunique() == 1).all()


def test_patrons_with_identical_features_form_one_segment(library, run):
    library.title(holds=7)
    assert values(run(patron_segments), "segment") == [0] * 7


def test_detects_injected_anomalies_among_normal_patrons(library, run):
    rng = random.Random(6)
    titles = [library.title() for _ in range(200)]

    def make_patron(
        holds, placed=lambda: ago(days=rng.randrange(99), hours=rng.randint(-9, 9))
    ):
        patron = library.patron()
        for overrides in holds:
            library.hold(
                rng.choice(titles), placed(), patron_record_id=patron, **overrides
            )
        return patron

    for _ in range(600):
        make_patron(
            [{"is_frozen": rng.random() < 0.05} for _ in range(rng.randint(1, 12))]
        )
    expected_signals = {
        make_patron(
            [{}] * 30, lambda: ago(days=3, seconds=rng.randint(1, 60))
        ): "bursts",
        make_patron(
            [{}] * 30, lambda: ago(days=rng.randrange(999), hours=11)
        ): "odd_hours",
        make_patron([{"record_id": titles[0]}] * 20): "repeats",
        make_patron([{"is_frozen": True}] * 20): "parking",
        make_patron([{"pickup_location_code": f"b{n}"} for n in range(15)]): "branches",
    }
    anomalies = run(unusual_patron_activity).where("is_unusual")
    assert (
        dict(values(anomalies, "patron_record_id", "main_signal")) == expected_signals
    )


def test_every_patron_is_scored_and_anomaly_rate_is_low(spark, source):
    scores = unusual_patron_activity(spark, source).toPandas()
    patrons = get_definition_rows(source, "patron_hold_summary")
    expected = {patron["patron_record_id"]: patron["holds"] for patron in patrons}
    assert dict(zip(scores.patron_record_id, scores.holds, strict=True)) == expected
    assert np.isfinite(scores.score).all()
    assert scores.is_unusual.mean() == pytest.approx(0, abs=0.02)
