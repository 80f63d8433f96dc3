"""Tests for the error bounds of approximate queries and for model quality on held-out events."""

import json
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.ml import PipelineModel

from alertlake.learning import classifier, forecast, near_duplicates, templates
from alertlake.queries import analytics, models
from alertlake.queries.defaults import FORECAST_START, TRAINING_END
from alertlake.session import materialize_and_count
from alertlake.sources.tables import read_table
from tests import brute_force
from tests.support import make_event, make_df, collect_tuples, utc


@pytest.fixture(scope="module")
def larger_dir(data_dir):
    """Return the directory of a dataset with enough events for model training."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def larger_archive(larger_dir):
    return brute_force.Model(larger_dir).archive


def test_distinct_estimates_are_within_five_percent(spark, tables_dir, model):
    hashes_by_period = defaultdict(list)
    for row in filter(lambda row: row.content_hash, model.archive):
        for period in (
            f"{row.archived_at:%Y-%m-%d}",
            f"{row.archived_at:%Y-%m}",
            "all",
        ):
            hashes_by_period[period].append(row.content_hash)
    rows = collect_tuples(analytics.approx_distinct_hashes(spark, tables_dir))
    assert sorted(row[:2] for row in rows) == sorted(
        (period, len(hashes)) for period, hashes in hashes_by_period.items()
    )
    assert all(
        estimate == pytest.approx(len(set(hashes_by_period[period])), rel=0.05, abs=2)
        for period, _, estimate in rows
    )


def test_lag_quantile_rank_error_is_within_half_a_percent(spark, tables_dir, model):
    lags = defaultdict(list)
    for row in model.archive:
        event_time = brute_force.event_time(brute_force.parse_json(row.event_json))
        if event_time and event_time <= row.archived_at:
            lags[row.alert_type].append(
                (row.archived_at - event_time) // timedelta(milliseconds=1)
            )
    rows = collect_tuples(analytics.approx_lag_quantiles(spark, tables_dir))
    assert sorted(row[0] for row in rows) == sorted(lags)
    for alert_type, count, *quantiles, max_lag in rows:
        sorted_lags = sorted(lags[alert_type])
        margin = 0.005 * count + 1
        assert (count, max_lag) == (len(sorted_lags), sorted_lags[-1])
        for fraction, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in sorted_lags
            assert (
                bisect_left(sorted_lags, value) + 1 - margin
                <= fraction * count
                <= bisect_right(sorted_lags, value) + margin
            )


def test_frequent_alerts_include_all_heavy_hitters_and_exclude_rare_hashes(
    spark, tables_dir, model
):
    counts = Counter(
        (f"{row.archived_at:%Y%m}", row.content_hash)
        for row in model.archive
        if row.content_hash
    )
    monthly_totals = Counter(month for month, _ in counts.elements())
    rows = collect_tuples(analytics.approx_frequent_alerts(spark, tables_dir))
    assert {
        key for key, count in counts.items() if count >= 0.01 * monthly_totals[key[0]]
    } <= {row[:2] for row in rows}
    for month, content_hash, estimate, month_events in rows:
        assert month_events == monthly_totals[month]
        assert (
            abs(estimate - counts[month, content_hash])
            <= 0.005 * month_events
            <= counts[month, content_hash]
        )


@pytest.mark.parametrize(
    ("query", "label", "classes", "accuracy"),
    [
        (models.learn_alert_level, "alert_level", ("warning", "critical"), 0.75),
        (
            models.learn_alert_type,
            "alert_type",
            ("dev", "iec", "business", "general"),
            0.5,
        ),
    ],
)
def test_classifier_is_accurate_on_held_out_events_and_can_be_reloaded(
    spark, larger_dir, larger_archive, tmp_path, query, label, classes, accuracy
):
    predictions = {
        row[0]: row[1]
        for row in collect_tuples(query(spark, larger_dir, str(tmp_path / "model")))
    }
    held_out = {
        row.event_id: getattr(row, label)
        for row in larger_archive
        if row.content_hash
        and (getattr(row, label) not in classes or row.archived_at >= TRAINING_END)
    }
    is_correct = [
        predictions[event_id] == true_label
        for event_id, true_label in held_out.items()
        if true_label in classes
    ]
    assert predictions.keys() == held_out.keys()
    assert set(predictions.values()) <= set(classes)
    assert sum(is_correct) / len(is_correct) >= accuracy

    reloaded_predictions_df = classifier.predict(
        PipelineModel.load(str(tmp_path / "model")),
        read_table(spark, larger_dir, "archived_events"),
    )
    assert (
        predictions.items()
        <= dict(
            collect_tuples(reloaded_predictions_df.select("event_id", "predicted"))
        ).items()
    )


def test_classifier_handles_missing_class_and_empty_or_unseen_text(spark):
    training_df = make_df(
        spark,
        "archived_events",
        [make_event(1, alert_level="critical", event_json='{"detail":"disk full"}')],
    )
    trained_model = classifier.train(
        training_df, "alert_level", ("warning", "critical")
    )
    unseen_events = [
        make_event(i, event_json=text)
        for i, text in enumerate(['{"detail":""}', '{"detail":"雷达"}', "not json"])
    ]
    predictions_df = classifier.predict(
        trained_model, make_df(spark, "archived_events", unseen_events)
    )
    for predicted, scores in collect_tuples(
        predictions_df.select("predicted", "scores")
    ):
        assert predicted == "critical"
        assert sum(dict(scores).values()) == pytest.approx(1)


def test_forecast_error_is_at_most_ten_percent_above_mean_baseline(
    spark, larger_dir, larger_archive
):
    counts = Counter(
        (r.alert_type, r.archived_at.replace(minute=0, second=0, microsecond=0))
        for r in larger_archive
    )
    training_hours = (FORECAST_START - min(hour for _, hour in counts)) / timedelta(
        hours=1
    )
    totals = Counter(
        row.alert_type for row in larger_archive if row.archived_at < FORECAST_START
    )
    rows = collect_tuples(models.forecast_alert_volume(spark, larger_dir))

    forecast_hours = [FORECAST_START + timedelta(hours=hour) for hour in range(168)]
    assert sorted(row[:2] for row in rows) == [
        (alert_type, hour) for alert_type in sorted(totals) for hour in forecast_hours
    ]
    assert all(
        predicted >= 0 and actual == counts[alert_type, hour]
        for alert_type, hour, predicted, actual in rows
    )
    squared_error = sum((predicted - actual) ** 2 for *_, predicted, actual in rows)
    assert squared_error <= 1.1 * sum(
        (totals[alert_type] / training_hours - actual) ** 2
        for alert_type, *_, actual in rows
    )


def test_forecast_learns_daily_seasonality_without_data_leakage(spark):
    training_events = [
        make_event(0, archived_at=utc(days=day, hours=9))
        for day in range(28)
        for _ in range(10)
    ]
    future_events = [make_event(0, archived_at=utc(days=28, hours=3))] * 500
    future_events += [make_event(0, archived_at=utc(days=28), alert_type="new")]
    rows = collect_tuples(
        forecast.forecast_hourly_events(
            make_df(spark, "archived_events", training_events + future_events),
            utc(days=28),
            hours=24,
        )
    )
    assert {
        hour.hour: round(predicted)
        for _, hour, predicted, _ in rows
        if round(predicted)
    } == {9: 10}
    assert len(rows) == 24


def assert_similar_pairs_match_reference(rows, texts):
    expected_hashes = [
        a
        for a in texts
        if any(
            a != b and brute_force.jaccard_similarity(texts[a], texts[b]) >= 0.8
            for b in texts
        )
    ]
    assert sorted(row[0] for row in rows) == sorted(expected_hashes)
    assert all(
        a != b
        and 0.8 <= similarity == brute_force.jaccard_similarity(texts[a], texts[b])
        for a, b, similarity in rows
    )


def test_inbox_near_duplicates_match_reference(spark, tables_dir, model):
    texts = {
        event.hash: event.normalized for event in model.good_events if event.normalized
    }
    assert_similar_pairs_match_reference(
        collect_tuples(models.near_duplicate_alerts(spark, tables_dir)), texts
    )


def test_near_duplicates_of_short_and_long_texts_at_the_threshold(spark, monkeypatch):
    rng = random.Random(3)
    texts = {"order": "a b a", "other order": "b a", "alone": "a"}
    for cluster in range(150):
        words = rng.sample(range(300), rng.choice([4, 5, 9, 10, 14, 15, 18, 40, 120]))
        for member in range(2):
            sampled_words = rng.sample(
                words, len(words) - rng.randrange(len(words) // 8 + 2)
            )
            texts[f"{cluster}-{member}"] = " ".join(
                f"w{word}"
                for word in sampled_words + rng.sample(range(600), rng.randrange(2))
            )
    texts_df = spark.createDataFrame(
        [*texts.items(), ("empty", ""), ("empty too", "")] * 2,
        "content_hash string, normalized string",
    )
    assert_similar_pairs_match_reference(
        collect_tuples(near_duplicates.find_similar_texts(texts_df)), texts
    )
    monkeypatch.setattr(near_duplicates, "MAX_OPEN_TEXTS", 0)
    monkeypatch.delattr(near_duplicates, "_split")
    assert_similar_pairs_match_reference(
        collect_tuples(near_duplicates.find_similar_texts(texts_df, exact=True)), texts
    )


def test_large_cluster_of_long_near_duplicates_is_matched_without_all_pairs_comparison(
    spark,
):
    rng, size = random.Random(5), 5000
    cluster = [
        (f"h{i}", " ".join(f"w{word}" for word in rng.sample(range(60), 55)))
        for i in range(size)
    ]
    rows = collect_tuples(
        near_duplicates.find_similar_texts(
            spark.createDataFrame(cluster, ["content_hash", "normalized"])
        )
    )
    texts = dict(cluster)
    assert sorted(row[0] for row in rows) == sorted(texts)
    assert all(
        a != b
        and 0.8 <= similarity == brute_force.jaccard_similarity(texts[a], texts[b])
        for a, b, similarity in rows
    )


def test_candidate_pairs_grow_linearly_with_high_recall_on_small_vocabulary(
    spark, monkeypatch
):
    verify_candidates = near_duplicates._best_true_partners
    candidate_counts = Counter()

    def count_and_verify(candidates_df, *args):
        candidates_df, count = materialize_and_count(candidates_df)
        candidate_counts[size] += count
        return verify_candidates(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_best_true_partners", count_and_verify)
    for size in (500, 2000):
        rng = random.Random(size)
        samples = [rng.sample(range(10, 70), 23) for _ in range(size)]
        word_lists = [words[:20] for words in samples] + [
            words[3:] for words in samples[: size // 10]
        ]
        texts = [
            (str(i), " ".join(map(str, [*range(10), *words])))
            for i, words in enumerate(word_lists)
        ]
        matches_df = near_duplicates.find_similar_texts(
            spark.createDataFrame(texts, ["content_hash", "normalized"])
        )
        assert matches_df.count() >= 0.97 * 2 * (size // 10)
    assert candidate_counts[2000] <= min(6 * candidate_counts[500], 2000)


def test_template_mining_recovers_source_templates(spark):
    rng = random.Random(4)
    expected_templates = {
        "cabinet {n} lost power at {station}": "cabinet <*> lost power at <*>",
        "cabinet {n} regained power at {station}": "cabinet <*> regained power at <*>",
        "2025-01-02 03:04:05.{n} link from {station} to {host} is down": "link from <*> to <*> is down",
        "{station} 雷达天线停转，请值班员检查": "<*> 雷达天线停转，请值班员检查",
        **{word: word for word in ("stopped", "started", "paused", "")},
    }
    sampled_messages = rng.choices(list(expected_templates), k=400)
    details = [
        message.format(
            n=rng.randrange(999),
            station=rng.choice(["XAAA", "QBBB", "XCCC"]),
            host=rng.choice(["ann", "bo", "cy"]),
        )
        for message in sampled_messages
    ]
    rows = [
        make_event(
            i, content_hash=f"h{detail}", event_json=json.dumps({"detail": detail})
        )
        for i, detail in enumerate(details)
    ]
    templates_df = templates.mine_templates(
        make_df(spark, "archived_events", rows)
    ).select("template", "event_count")
    assert dict(collect_tuples(templates_df)) == Counter(
        expected_templates[message] for message in sampled_messages
    )


def test_templates_cover_every_alert_in_far_fewer_groups_than_hashes(
    spark, larger_dir, larger_archive
):
    hashes = [row.content_hash for row in larger_archive if row.content_hash]
    counts = [
        count
        for (count,) in collect_tuples(
            models.mine_alert_templates(spark, larger_dir).select("event_count")
        )
    ]
    assert sum(counts) == len(hashes)
    assert len(counts) < len(set(hashes)) / 5
