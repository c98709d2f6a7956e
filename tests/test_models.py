"""Tests for model accuracy on holdout data, data leakage, and edge-case or empty input."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from playtally.operators.catalog import series_audiences
from playtally.plans.models import (
    forecast,
    lapse,
    queries,
    tastes,
    titles,
    view_quality,
)
from playtally.plans.models.queries import (
    LAST_FOUR_WEEKS_START,
    LAST_TWO_MONTHS_START,
    CURRENT_YEAR_START,
)
from playtally.sources.feeds import Feeds
from tests.support import (
    assert_same_rows,
    get_data_dir,
    feed,
    collect_sorted_rows,
    run_crosscheck_sql,
    write_feeds,
)


@pytest.fixture(scope="module")
def large(spark):
    return Feeds(spark, get_data_dir("sf0.1"))


def compute_roc_auc(labels, scores):
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def get_watched_series(detail_df, content_df):
    series_by_visitor = defaultdict(set)
    for series, visitor in series_audiences(detail_df, content_df).collect():
        series_by_visitor[visitor].add(series)
    return series_by_visitor


def test_lapse_model_meets_auc_and_calibration_thresholds(spark, large):
    result = queries.visitor_lapse_model(spark, large.location).toPandas()
    assert compute_roc_auc(result.lapsed, result.risk) >= 0.7
    assert abs(result.risk.mean() - result.lapsed.mean()) <= 0.08


def test_lapse_model_scores_exactly_the_recently_active_visitors(spark, awkward):
    visits = collect_sorted_rows(awkward.detail.select("visitor_id", "day_dt").dropna())
    active = {
        visitor
        for visitor, day in visits
        if 1 <= (LAST_FOUR_WEEKS_START - day).days <= 56
    }
    retained = {
        visitor
        for visitor, day in visits
        if 0 <= (day - LAST_FOUR_WEEKS_START).days < 28
    }
    result = collect_sorted_rows(queries.visitor_lapse_model(spark, awkward.location))
    assert_same_rows(
        [row[:2] for row in result],
        [(visitor, visitor not in retained) for visitor in active],
    )
    assert all(0 <= risk <= 1 for _, _, risk in result)


def test_qualified_view_model_meets_auc_and_calibration_thresholds(spark, large):
    result = queries.qualified_view_model(spark, large.location).toPandas()
    assert compute_roc_auc(result.qualified, result.score) >= 0.7
    assert abs(result.score.mean() - result.qualified.mean()) <= 0.05


def test_qualified_view_model_scores_every_holdout_view(spark, awkward):
    views = [
        (*row[:3], row[-1])
        for row in run_crosscheck_sql("qualified_view", awkward.location)
        if row[0] >= LAST_TWO_MONTHS_START
    ]
    result = collect_sorted_rows(queries.qualified_view_model(spark, awkward.location))
    assert_same_rows([row[:4] for row in result], views)
    assert all(0 <= row[4] <= 1 for row in result)


def test_recommendations_beat_popularity_baseline(spark, large):
    is_history = col("day_dt") < LAST_TWO_MONTHS_START
    history, holdout = (
        get_watched_series(large.detail.where(condition), large.content)
        for condition in (is_history, ~is_history)
    )
    audience_sizes = Counter(
        series for watched in history.values() for series in watched
    )
    popular_series = sorted(
        audience_sizes, key=lambda series: (-audience_sizes[series], series)
    )
    baseline_hits = sum(
        bool(holdout[v] & set([s for s in popular_series if s not in watched][:5]))
        for v, watched in history.items()
    )
    recommendations = collect_sorted_rows(
        queries.series_recommendations(spark, large.location), "visitor_id", "series"
    )
    assert (
        len(
            {
                visitor
                for visitor, series in recommendations
                if series in holdout[visitor]
            }
        )
        >= 1.1 * baseline_hits
    )


def test_recommends_up_to_five_unwatched_series_per_visitor(spark, awkward):
    sparse_df = awkward.detail.where("visitor_id = -3 OR duration_sec_qty IN (0, 60)")
    history = get_watched_series(
        sparse_df.where(col("day_dt") < LAST_TWO_MONTHS_START), awkward.content
    )
    known_series = set.union(*history.values())
    result = sorted(
        tastes.recommend_series(
            sparse_df, awkward.content, LAST_TWO_MONTHS_START
        ).collect()
    )
    assert {row.visitor_id for row in result} <= set(history)
    for visitor, watched in history.items():
        visitor_recs = [row for row in result if row.visitor_id == visitor]
        assert [row.rec_rank for row in visitor_recs] == list(
            range(1, min(5, len(known_series - watched)) + 1)
        )
        assert len(
            {row.series for row in visitor_recs} & (known_series - watched)
        ) == len(visitor_recs)
        assert [row.score for row in visitor_recs] == sorted(
            (row.score for row in visitor_recs), reverse=True
        )


def evaluate_segment_fit(result):
    """Return the fraction of visitors assigned to their nearest centroid and the fraction of variance unexplained."""
    points = result[list(tastes.DAYPART_SHARES.values())]
    assert np.allclose(points.sum(axis=1), 1) and sorted(
        result.segment.unique()
    ) == list(range(6))
    centroids = points.groupby(result.segment).mean().to_numpy()
    sq_distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    sq_errors = sq_distances[np.arange(len(points)), result.segment]
    return (sq_errors <= sq_distances.min(axis=1) + 1e-12).mean(), sq_errors.sum() / (
        (points - points.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_converge_with_low_unexplained_variance(spark, scale):
    nearest_centroid_rate, unexplained_variance = evaluate_segment_fit(
        queries.visitor_segments(spark, get_data_dir(scale)).toPandas()
    )
    assert nearest_centroid_rate >= 0.98 and unexplained_variance <= 0.35


def test_segments_converge_on_edge_case_feeds(spark, awkward):
    assert (
        evaluate_segment_fit(
            queries.visitor_segments(spark, awkward.location).toPandas()
        )[0]
        >= 0.98
    )


def test_forecast_beats_trailing_mean_baseline(spark, large):
    daily_starts_df = (
        large.detail.where("media_start_cnt > 0")
        .groupBy("device_type_nm", "day_dt")
        .sum("media_start_cnt")
    )
    streams = Counter(
        {(device, day): count for device, day, count in daily_starts_df.collect()}
    )
    result = queries.daily_streams_forecast(spark, large.location).collect()
    assert set(Counter(row.device_type_nm for row in result).values()) == {28}
    model_error = baseline_error = 0
    for device, day, actual, predicted in result:
        assert actual == streams[device, day] and predicted >= 0
        baseline = (
            sum(
                streams[device, LAST_FOUR_WEEKS_START - timedelta(days=lag)]
                for lag in range(1, 29)
            )
            / 28
        )
        model_error = model_error + abs(predicted - actual)
        baseline_error = baseline_error + abs(baseline - actual)
    assert model_error <= 0.85 * baseline_error


def test_forecast_uses_history_from_1000_days_before_cutoff(spark):
    def forecast_with_spike(spike):
        starts_by_lag = {lag: spike if lag == 1000 else 10 for lag in range(1, 1001)}
        rows = [
            {
                "day_dt": LAST_FOUR_WEEKS_START - timedelta(days=lag),
                "media_start_cnt": n,
            }
            for lag, n in starts_by_lag.items()
        ]
        detail_df = feed(spark, "video_detail", rows, device_type_nm="OTT")
        return [
            value
            for (value,) in collect_sorted_rows(
                forecast.forecast_streams(detail_df, LAST_FOUR_WEEKS_START),
                "forecast_strms",
            )
        ]

    assert forecast_with_spike(10) == pytest.approx([10] * 28)
    assert max(forecast_with_spike(100_000)) > 11


def test_forecast_covers_every_weekday_with_one_day_of_history(awkward):
    detail_df = awkward.detail.where(
        col("day_dt") >= LAST_FOUR_WEEKS_START - timedelta(days=1)
    )
    forecasts = collect_sorted_rows(
        forecast.forecast_streams(detail_df, LAST_FOUR_WEEKS_START), "forecast_strms"
    )
    assert forecasts and all(0 <= value < float("inf") for (value,) in forecasts)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_title_classifier_meets_accuracy_threshold(spark, scale):
    result = (
        queries.category_from_title(spark, get_data_dir(scale))
        .dropna(subset="category")
        .toPandas()
    )
    assert (result.category == result.predicted).mean() >= 0.8


def test_title_classifier_handles_any_title_and_ignores_holdout_labels(awkward):
    is_holdout = col("video_air_dt_ut") >= lit(CURRENT_YEAR_START).cast("timestamp_ntz")
    relabelled = when(is_holdout, "Live").otherwise(col("primary_category_nm"))
    catalogs = awkward.content, awkward.content.withColumn(
        "primary_category_nm", relabelled
    )
    result, relabelled_result = (
        collect_sorted_rows(
            titles.predict_categories(content_df, CURRENT_YEAR_START).drop("category")
        )
        for content_df in catalogs
    )
    assert result and all(
        category in titles.CATEGORIES and 0 <= probability <= 1
        for _, category, probability in result
    )
    assert_same_rows(relabelled_result, result)


@pytest.mark.parametrize(
    ("model", "cutoff", "changed", "outcome"),
    [
        (
            lambda detail_df, _, cutoff: lapse.predict_lapse_risk(detail_df, cutoff),
            LAST_FOUR_WEEKS_START,
            "visitor_id",
            "lapsed",
        ),
        (
            lambda detail_df, _, cutoff: forecast.forecast_streams(detail_df, cutoff),
            LAST_FOUR_WEEKS_START,
            "media_start_cnt",
            "actual_strms",
        ),
        (
            view_quality.view_scores,
            LAST_TWO_MONTHS_START,
            "duration_sec_qty",
            "qualified",
        ),
        (tastes.recommend_series, LAST_TWO_MONTHS_START, "visitor_id", ""),
    ],
    ids=["lapse", "forecast", "view quality", "recommendations"],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, model, cutoff, changed, outcome
):
    feeds = Feeds(spark, get_data_dir("sf0.001"))
    altered_df = feeds.detail.withColumn(
        changed, when(col("day_dt") < cutoff, col(changed)).otherwise(7)
    )
    assert_same_rows(
        *[
            model(detail_df, feeds.content, cutoff).drop(outcome)
            for detail_df in (feeds.detail, altered_df)
        ]
    )


def test_models_return_no_rows_for_empty_feeds(spark, tmp_path):
    feeds_dir = write_feeds(tmp_path, {})
    models = (
        queries.visitor_lapse_model,
        queries.qualified_view_model,
        queries.series_recommendations,
        queries.visitor_segments,
        queries.daily_streams_forecast,
        queries.category_from_title,
    )
    assert all(model(spark, feeds_dir).isEmpty() for model in models)
