"""Graph analytics on plays: shared-device account groups, content PageRank and audience overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, unix_micros

from daybook.analytics.activity import SESSION_GAP_SECONDS
from daybook.functions import utc
from daybook.operators.components import find_component_roots
from daybook.operators.numbering import pair_consecutive_rows
from daybook.operators.overlap import find_top_overlaps
from daybook.operators.page_rank import page_rank
from daybook.operators.skew import salted_join
from daybook.sources.scratch import materialize


def group_accounts_by_shared_device(plays: DataFrame) -> DataFrame:
    """Group users into connected components by shared device, labelled with the smallest user id.

    Each device's users are linked to its smallest user id rather than pairwise, so the number of
    edges never exceeds the number of distinct user-device pairs.
    """
    user_devices = materialize(plays.select("user_id", "device_id").distinct())
    valid_user_devices = user_devices.filter(col("device_id") != "")
    shared_devices = (
        valid_user_devices.groupBy("device_id")
        .agg(F.min("user_id").alias("b"), count("*").alias("users"))
        .filter(col("users") > 1)
    )
    edges = salted_join(valid_user_devices, shared_devices, ["device_id"]).select(
        col("user_id").alias("a"), "b"
    )
    members = find_component_roots(edges).toDF("user_id", "group_id")
    group_sizes = members.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    roots = (
        user_devices.select("user_id", lit(False).alias("joined"))
        .unionByName(members.select("user_id", lit(True).alias("joined")))
        .groupBy("user_id")
        .agg(F.max("joined").alias("joined"))
        .filter(~col("joined"))
        .select("user_id", col("user_id").alias("group_id"))
        .join(group_sizes, "group_id", "left")
        .fillna({"group_size": 1})
    )
    all_users = roots.unionByName(salted_join(members, group_sizes, ["group_id"]))
    return all_users.select("user_id", "group_id", "group_size")


def compute_content_page_rank(
    plays: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Compute content PageRank over the transitions between each user's consecutive plays."""
    valid_plays = materialize(
        plays.select("user_id", "played_at", "play_id", "content_id").dropna()
    )
    micros_to_next = unix_micros("next.played_at") - unix_micros("played_at")
    edges = materialize(
        pair_consecutive_rows(
            valid_plays,
            ["user_id"],
            ["played_at", "play_id"],
            ["played_at", "content_id"],
        )
        .filter(micros_to_next <= gap_seconds * utc.MICROS_PER_SECOND)
        .select(
            col("content_id").alias("source"), col("next.content_id").alias("target")
        )
        .filter(col("source") != col("target"))
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    in_weights = edges.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("in_weight")
    )
    return (
        page_rank(valid_plays.select(col("content_id").alias("node")).distinct(), edges)
        .join(in_weights, "node", "left")
        .fillna({"in_weight": 0})
        .withColumnRenamed("node", "content_id")
    )


def compute_audience_overlap(
    plays: DataFrame, top_n: int = 10, min_shared: int = 2
) -> DataFrame:
    """Return the most similar items for each content item, ranked by exact audience overlap."""
    user_items = plays.select("user_id", "content_id").dropna().toDF("member", "item")
    return find_top_overlaps(user_items, top_n, min_shared).toDF(
        "content_id", "similar_rank", "similar_id", "shared_listeners", "similarity"
    )
