"""Visitor segmentation and series recommendations based on daypart preferences."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    datediff,
    exp,
    explode,
    floor,
    lit,
    log,
    posexplode,
    row_number,
    sequence,
    struct,
)

from playtally.functions.columns import all_not_null
from playtally.functions.measures import sum_where
from playtally.operators.catalog import get_videos, with_video_metadata
from playtally.operators.joins import lookup_join
from playtally.operators.ordered import with_running_total
from playtally.sources.scratch import materialize

DAYPART_SHARES = {
    "Primetime": "primetime_share",
    "Late Night": "late_night_share",
    "Daytime": "daytime_share",
    "Kids": "kids_share",
    "News": "news_share",
    "Sports": "sports_share",
}

# Time constant of the recency decay: a view's weight falls to 1/e after this many days.
_DECAY_DAYS = 60
# Weight of global popularity in the score; it ranks series that a visitor's peer group has not watched.
_GLOBAL_WEIGHT = 0.02


def compute_daypart_shares(detail: DataFrame, content: DataFrame) -> DataFrame:
    """Compute each visitor's share of viewing time in each of the six dayparts."""
    valid_views = detail.filter(
        all_not_null("visitor_id") & (col("duration_sec_qty") > 0)
    )
    daypart_videos = get_videos(content).filter(col("daypart").isin(*DAYPART_SHARES))
    shares = [
        (
            sum_where(col("daypart") == daypart, "duration_sec_qty")
            / F.sum("duration_sec_qty")
        ).alias(column)
        for daypart, column in DAYPART_SHARES.items()
    ]
    return (
        with_video_metadata(valid_views, daypart_videos, "daypart")
        .groupBy("visitor_id")
        .agg(*shares)
    )


def cluster_taste_segments(
    detail: DataFrame, content: DataFrame, k: int = 6, num_runs: int = 3
) -> DataFrame:
    """Return daypart shares with a k-means `segment`, using the best of several runs to avoid poor local optima."""
    shares = materialize(compute_daypart_shares(detail, content))
    if shares.isEmpty():
        return shares.withColumn("segment", lit(0))
    feature_cols = list(DAYPART_SHARES.values())
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    # Many visitors watch only one daypart. Collapse duplicates into weighted points so they don't dominate the
    # initial centroids.
    weighted_points = assembler.transform(
        materialize(shares.groupBy(*feature_cols).count())
    )
    kmeans = KMeans(
        k=k, weightCol="count", predictionCol="segment", maxIter=100, initSteps=3
    )
    models = [
        kmeans.fit(weighted_points, {kmeans.seed: seed}) for seed in range(num_runs)
    ]
    best_model = max(
        models,
        key=lambda m: (sum(map(bool, m.summary.clusterSizes)), -m.summary.trainingCost),
    )
    return best_model.transform(assembler.transform(shares)).drop("features")


def recommend_series(
    detail: DataFrame, content: DataFrame, cutoff: date, count: int = 5
) -> DataFrame:
    """Recommend unwatched series to each visitor seen before the cutoff, ranked by recent peer group popularity.

    A peer group consists of visitors with the same favourite daypart. For a visitor who has watched n series,
    only the group's top n + `count` are needed as candidates, so the cost scales with the viewing history rather
    than the cross join of visitors and series.
    """
    past_views = detail.filter(all_not_null("visitor_id") & (col("day_dt") < cutoff))
    daypart_index = coalesce(
        array_position(lit(list(DAYPART_SHARES)), col("daypart")), lit(0)
    ).cast("int")
    series_videos = (
        get_videos(content)
        .filter(all_not_null("series"))
        .withColumn("taste", daypart_index)
    )
    history = materialize(
        with_video_metadata(past_views, series_videos, "series", "taste")
        .groupBy("visitor_id", "series")
        .agg(
            F.max("taste").alias("taste"),
            F.count("*").alias("viewings"),
            exp(datediff(F.max("day_dt"), lit(cutoff)) / _DECAY_DAYS)
            .cast("decimal(28, 27)")
            .alias("weight"),
        )
    )
    visitors = materialize(
        history.groupBy("visitor_id", "taste")
        .agg(F.count("*").alias("watched"), F.sum("viewings").alias("viewings"))
        .groupBy("visitor_id")
        .agg(
            F.max(struct("watched", "viewings", "taste"))["taste"].alias("peers"),
            F.sum("watched").alias("watched"),
        )
    )
    peer_rankings = materialize(
        _rank_series_by_peer_group(lookup_join(history, visitors, ["visitor_id"]))
    )
    candidate_ranks = visitors.withColumn(
        "place", explode(sequence(lit(1), col("watched") + count))
    )
    rank = row_number().over(Window.partitionBy("visitor_id").orderBy("place"))
    return (
        lookup_join(candidate_ranks, peer_rankings, ["peers", "place"])
        .join(history, ["visitor_id", "series"], "left_anti")
        .select("visitor_id", rank.alias("rec_rank"), "series", "score")
        .filter(col("rec_rank") <= count)
    )


def _rank_series_by_peer_group(history: DataFrame) -> DataFrame:
    """Score and rank every series within each peer group. Decimal weights keep tie-breaking deterministic."""
    peer_weights = [
        sum_where(col("peers") == group_id, "weight")
        for group_id in range(len(DAYPART_SHARES) + 1)
    ]
    score = col("among_peers").cast("double") + _GLOBAL_WEIGHT * col("among_all")
    scored = materialize(
        history.groupBy("series")
        .agg(array(*peer_weights).alias("weights"), F.sum("weight").alias("among_all"))
        .select(
            "series", "among_all", posexplode("weights").alias("peers", "among_peers")
        )
        .select(
            "peers",
            "series",
            score.alias("score"),
            (-score).alias("deficit"),
            lit(1).alias("one"),
        )
    )
    score_bucket = -floor(64 * log(col("score") + 1e-9))
    ranked = with_running_total(
        scored, ["peers"], ["deficit", "series"], score_bucket, "one"
    )
    return ranked.select("peers", col("running").alias("place"), "series", "score")
