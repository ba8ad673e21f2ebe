"""Content recommendations using item-to-item collaborative filtering.

The neighbourhood model links items that are played consecutively. A candidate's score is its
strongest link from any item in the user's history. The result is exact, but each item's links are
searched in descending order of strength and only while they could still change the user's top k,
which avoids a cross join between users and the catalogue.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    stack,
    struct,
    when,
)

from daybook.columns import EVENT_DATE
from daybook.operators.numbering import pair_consecutive_rows, add_row_numbers
from daybook.operators.screening import prefilter_by_keys
from daybook.operators.skew import SALT, Salting, repeat_rows, salted_join
from daybook.session import estimate_shuffle_partitions
from daybook.sources.scratch import materialize, release

# Smoothing term added to each item's listener count to down-weight links from rare items.
_PRIOR_LISTENERS = 10
_DEPTH_GROWTH_FACTOR = 16
# Target number of played items whose candidates are ranked in one task.
_CONTENTS_PER_TASK = 200_000


def recommend(
    plays: DataFrame, cut_off: date, top_k: int = 10, first_links: int = 16
) -> DataFrame:
    """Return the ``top_k`` unplayed items as of the cut-off for each user with an earlier play.

    Short lists are padded with the most popular unplayed items, at score 0. ``first_links`` is the
    initial number of links searched per item and does not affect the result.
    """
    sort_keys = ["played_at", "play_id"]
    history = materialize(
        plays.filter(col(EVENT_DATE) < cut_off)
        .select("user_id", "content_id", *sort_keys)
        .dropna()
    )
    played = materialize(history.select("user_id", "content_id").distinct())
    listener_counts = played.groupBy("content_id").agg(count("*").alias("listeners"))
    popularity = add_row_numbers(
        listener_counts, [desc("listeners"), "content_id"], "place"
    )

    transitions = pair_consecutive_rows(history, ["user_id"], sort_keys, ["content_id"])
    recs = _recommend_from_neighbours(
        materialize(_compute_neighbour_weights(transitions, popularity)),
        played,
        top_k,
        first_links,
    )
    return _fill_with_popular_content(recs, played, popularity, top_k).select(
        "user_id", "pick_rank", "content_id", col("strength").alias("score")
    )


def _compute_neighbour_weights(
    transitions: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Compute the link strength from each item to each ``neighbour``.

    This is the smoothed share of the item's listeners who played the neighbour just before or after.
    """
    current_id = col("content_id")
    next_id = col("next.content_id")
    pairs = materialize(
        transitions.filter(current_id != next_id)
        .groupBy(
            least(current_id, next_id).alias("a"),
            greatest(current_id, next_id).alias("b"),
        )
        .agg(count_distinct("user_id").alias("users"))
        .select(
            stack(lit(2), "a", "b", "b", "a").alias("content_id", "neighbour"), "users"
        )
    )
    strength = (col("users") / (col("listeners") + _PRIOR_LISTENERS)).alias("strength")
    return salted_join(pairs, popularity, ["content_id"]).select(
        "content_id", "neighbour", strength
    )


def _recommend_from_neighbours(
    links: DataFrame, played: DataFrame, top_k: int, depth: int
) -> DataFrame:
    """Find each user's ``top_k`` items, increasing the search depth for users who have too few.

    A user's threshold (``bar``) is the strongest link beyond the current depth from any item they
    played. Only links that outrank it become candidates. All such links are within the depth, so
    the resulting recommendations are final.
    """
    window = Window.partitionBy("content_id").orderBy(desc("strength"), "neighbour")
    ranked = links.withColumn("closeness", row_number().over(window))
    sort_key = struct((-col("strength")).alias("weakness"), "neighbour")
    pending_plays, results = played, []
    while True:
        by_content, by_user = (
            Salting.of(pending_plays, [key]) for key in ("content_id", "user_id")
        )
        top_links = materialize(ranked.filter(col("closeness") <= depth + 1))
        thresholds = materialize(
            by_content.join(pending_plays, top_links.filter(col("closeness") > depth))
            .groupBy("user_id")
            .agg(F.min(sort_key).alias("bar"))
        )
        with_thresholds = by_user.join(pending_plays, thresholds, "left")
        candidates = (
            by_content.join(
                with_thresholds, top_links.filter(col("closeness") <= depth)
            )
            .filter(isnull("bar") | (sort_key < col("bar")))
            .select("user_id", col("neighbour").alias("content_id"), "strength")
            .withColumn("place", lit(None))
        )
        recs = materialize(
            _select_top_unplayed(candidates, pending_plays, top_k, by_user)
        )

        complete_users = recs.filter(col("pick_rank") == top_k)
        pending_users = materialize(
            thresholds.select("user_id").join(complete_users, "user_id", "left_anti")
        )
        release(top_links, thresholds)
        if pending_users.isEmpty():
            return reduce(DataFrame.unionByName, results, recs)
        results.append(materialize(recs.join(pending_users, "user_id", "left_anti")))
        pending_plays = materialize(
            by_user.join(pending_plays, pending_users, "left_semi")
        )
        depth *= _DEPTH_GROWTH_FACTOR


def _select_top_unplayed(
    candidates: DataFrame, played: DataFrame, top_k: int, salting: Salting
) -> DataFrame:
    """Select each user's ``top_k`` unplayed candidates.

    Candidates are partitioned by user, with hot users salted across several partitions. Only the
    top rows from each partition are shuffled for the final ranking.
    """
    salt = pmod(F.hash("content_id"), when(salting.is_hot, salting.ways).otherwise(1))
    num_partitions = estimate_shuffle_partitions(
        played.sparkSession, played.count(), _CONTENTS_PER_TASK
    )
    window = Window.partitionBy("user_id").orderBy(
        desc("strength"), "place", "content_id"
    )
    return (
        candidates.unionByName(
            played.withColumn("known", lit(True)), allowMissingColumns=True
        )
        .withColumn(SALT, salt)
        .repartition(num_partitions, "user_id", SALT)
        .groupBy("user_id", SALT, "content_id")
        .agg(
            F.max("strength").alias("strength"),
            F.min(col("place").cast("long")).alias("place"),
            F.max("known").alias("known"),
        )
        .filter(isnull("known"))
        .drop(SALT)
        .withColumn("pick_rank", row_number().over(window))
        .filter(col("pick_rank") <= top_k)
    )


def _fill_with_popular_content(
    recs: DataFrame, played: DataFrame, popularity: DataFrame, top_k: int
) -> DataFrame:
    """Pad short recommendation lists with popular items.

    For a user who has played n items, only the n + ``top_k`` most popular need to be considered.
    """
    complete_users = recs.filter(col("pick_rank") == top_k)
    pending_users = materialize(
        played.groupBy("user_id").count().join(complete_users, "user_id", "left_anti")
    )
    ranks = repeat_rows(pending_users, col("count") + top_k, "place")
    popular = salted_join(ranks, popularity, ["place"]).withColumn("strength", lit(0.0))
    partial, complete = (
        recs.join(pending_users, "user_id", how) for how in ("left_semi", "left_anti")
    )
    candidates = partial.unionByName(popular, allowMissingColumns=True)
    pending_plays, _ = prefilter_by_keys(played, pending_users, ["user_id"])
    filled = _select_top_unplayed(
        candidates, pending_plays, top_k, Salting.of(pending_plays, ["user_id"])
    )
    return complete.unionByName(filled)
