"""Exact top-k item neighbours by Jaccard similarity of their member sets.

Counting shared members with a self-join is quadratic in the size of the largest member. Members
are therefore split by *degree*, their number of items (the ``reach`` column):

1. Members with at most ``max_small_degree`` items are counted directly, at a bounded cost per row.
2. Those counts give each item a similarity threshold (``floor``), a lower bound for its k-th
   neighbour. This implies a minimum number of members that any top-k neighbour must share.
3. An item can therefore skip a few of its largest members and still find every top-k neighbour
   through the rest. This is the prefix filter of Bayardo et al., "Scaling Up All Pairs
   Similarity Search", 2007. A member larger than all others is never expanded.
4. Items with the same large members form an equivalence class. For an item that shares no small
   member with them, they differ only in size and id, so only the first k + 1, the class's
   *representatives*, can rank. Large members generate candidates from these alone.
5. Uncounted large members are looked up for candidates that could still reach the threshold.

The cost of a large member is thus its item count times its class count, and a few very large
members produce only a few classes.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    shiftright,
    size,
    sort_array,
    stack,
    when,
    xxhash64,
)

from daybook.operators.numbering import add_row_numbers
from daybook.operators.skew import Salting, repeat_rows, salted_join
from daybook.session import estimate_shuffle_partitions
from daybook.sources.scratch import materialize

# The integer code and member count of each item in a pair.
_PAIR_COLUMNS = ["a", "size_a", "b", "size_b"]
_PARTNER_COLUMN_RENAMES = {"a": "b", "size_a": "size_b"}
# Each basket item is packed into one integer: its code in this many low bits, its size above.
_CODE_BITS = 32
_PAIRS_PER_TASK = 3_000_000


def find_top_overlaps(
    memberships_df: DataFrame,
    top_k: int = 10,
    min_shared: int = 2,
    max_small_degree: int = 256,
) -> DataFrame:
    """Return ``(item, rank, neighbour, shared, similarity)`` for ``(member, item)`` rows.

    Neighbours share at least ``min_shared`` members and rank by similarity, then shared members,
    then lowest id. ``max_small_degree`` only splits the work and does not affect the result.
    """
    distinct_df = materialize(memberships_df.select("member", "item").distinct())
    sizes_df = distinct_df.groupBy("item").agg(count("*").alias("size_a"))
    # Codes preserve the sort order of the item ids, so they can break ties.
    items_df = add_row_numbers(
        sizes_df.filter(col("size_a") >= min_shared), ["item"], "a"
    )
    degrees_df = distinct_df.groupBy("member").agg(count("*").alias("reach"))
    encoded_df = (
        Salting.of(distinct_df, ["item"]).join(distinct_df, items_df).drop("item")
    )
    with_degree_df = materialize(
        Salting.of(distinct_df, ["member"]).join(encoded_df, degrees_df)
    )

    small_df = with_degree_df.filter(col("reach") <= max_small_degree)
    large_df = with_degree_df.filter(col("reach") > max_small_degree)
    pairs_df = _count_shared_small_members(small_df)
    if large_df.isEmpty():
        counts_df = _symmetrise_pairs(pairs_df)
    else:
        # An item in many pairs has many small members, so hot items are found without the pairs.
        pair_salting = Salting.of(small_df, ["a"])
        partial_df = _symmetrise_pairs(materialize(pairs_df))
        counts_df = _add_large_member_counts(
            partial_df,
            pair_salting,
            materialize(large_df),
            top_k,
            min_shared,
            max_small_degree,
        )

    top_k_df = materialize(_rank_neighbours(counts_df, top_k, min_shared))
    neighbour_ids_df = items_df.select(
        col("a").alias("b"), col("item").alias("neighbour")
    )
    decoded_df = (
        Salting.of(top_k_df, ["b"])
        .join(top_k_df, neighbour_ids_df)
        .join(items_df.select("a", "item"), "a")
    )
    return decoded_df.select("item", "rank", "neighbour", "shared", "similarity")


def _jaccard(shared: Column) -> Column:
    return shared / (col("size_a") + col("size_b") - shared)


def _rank_neighbours(counts_df: DataFrame, top_k: int, min_shared: int) -> DataFrame:
    """Return the ``top_k`` neighbours per item. Spark limits each task before the shuffle."""
    rank_window = Window.partitionBy("a").orderBy(
        desc("similarity"), desc("shared"), "b"
    )
    return (
        counts_df.filter(col("shared") >= min_shared)
        .withColumn("similarity", _jaccard(col("shared")))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= top_k)
    )


def _count_shared_small_members(small_df: DataFrame) -> DataFrame:
    """Count the small members shared by each pair, with the less frequent item as ``a``.

    Each item is shuffled with arrays of the more frequent items in its baskets. Pairs are thus
    exploded only in the task that counts them, and the most frequent items get the shortest arrays.
    """
    spark = small_df.sparkSession
    row_count, ordered_pair_count = small_df.agg(
        count("*"), F.sum(col("reach") - 1)
    ).first()
    packed_item = col("size_a") * 2**_CODE_BITS + col("a")
    basket_suffix = F.slice("basket", col("position") + 2, size("basket"))

    def unpack_item(column: str) -> tuple[Column, Column]:
        return col(column) % 2**_CODE_BITS, shiftright(column, _CODE_BITS)

    return (
        small_df.select("member", packed_item.alias("one"))
        .repartition(estimate_shuffle_partitions(spark, row_count), "member")
        .groupBy("member")
        .agg(sort_array(collect_list("one")).alias("basket"))
        .select("basket", posexplode("basket").alias("position", "one"))
        .filter(col("position") + 1 < size("basket"))
        .select("one", basket_suffix.alias("later"))
        .repartition(
            estimate_shuffle_partitions(
                spark, (ordered_pair_count or 0) // 2, _PAIRS_PER_TASK
            ),
            "one",
        )
        .sortWithinPartitions("one")
        .select("one", explode("later").alias("other"))
        .groupBy("one", "other")
        .count()
        .select(*unpack_item("one"), *unpack_item("other"), "count")
        .toDF(*_PAIR_COLUMNS, "shared")
    )


def _symmetrise_pairs(pairs_df: DataFrame) -> DataFrame:
    both_directions = stack(lit(2), *_PAIR_COLUMNS, "b", "size_b", "a", "size_a")
    return pairs_df.select(both_directions.alias(*_PAIR_COLUMNS), "shared")


def _add_large_member_counts(
    counts_df: DataFrame,
    pair_salting: Salting,
    large_df: DataFrame,
    top_k: int,
    min_shared: int,
    chunk_size: int,
) -> DataFrame:
    """Return exact shared-member counts for every pair that could be in an item's top k.

    ``counts_df`` is read once for the thresholds and once for the candidates. Its joins use
    ``pair_salting`` to spread hot items on either side of a pair.
    """

    def can_reach_threshold(uncounted_column: str) -> Column:
        max_shared = least(col("shared") + col(uncounted_column), col("size_b"))
        return (max_shared >= min_shared) & (_jaccard(max_shared) >= col("floor"))

    plan_df = materialize(_plan_prefix_filter(counts_df, large_df, top_k, min_shared))
    item_salting = Salting.of(large_df, ["a"])
    with_plan_df = item_salting.join(large_df, plan_df).fillna(0, ["floor", "left_out"])
    is_skipped = (col("reach") >= col("left_out_from")).eqNullSafe(True)

    class_roles_df = materialize(_assign_class_representatives(large_df, top_k))
    representatives_df = materialize(
        item_salting.join(large_df, class_roles_df.filter("follows"), "left_anti")
    )
    with_threshold_df = pair_salting.join(counts_df, plan_df, "left").fillna(0)
    with_partner_df = replace(pair_salting, key=("b",)).join(
        with_threshold_df.filter(can_reach_threshold("large_members")),
        class_roles_df.withColumnsRenamed(
            {"a": "b", "large_members": "large_members_b"}
        ),
        "left",
    )
    # A pair cannot share more large members than either of its items has.
    viable_pairs_df = with_partner_df.fillna(0).filter(
        can_reach_threshold("large_members_b")
    )
    # Probes join only to representatives, so for other partners no large member is counted yet.
    uncounted = when(col("follows"), col("large_members")).otherwise(col("left_out"))
    candidates_df = materialize(
        _meet(with_plan_df.filter(~is_skipped), representatives_df, chunk_size)
        .unionByName(viable_pairs_df, allowMissingColumns=True)
        .groupBy(*_PAIR_COLUMNS, "floor", "follows", uncounted.alias("uncounted"))
        .agg(F.sum("shared").alias("shared"))
        .filter(can_reach_threshold("uncounted"))
        .select(*_PAIR_COLUMNS, "follows", "shared")
    )
    lookups_df = materialize(
        item_salting.join(
            with_plan_df.select("member", "a", is_skipped.alias("spared")),
            candidates_df,
        )
        .filter(col("spared") | col("follows"))
        .select("member", *_PAIR_COLUMNS, lit(1).alias("shared"))
    )
    partner_members_df = large_df.select("member", col("a").alias("b"))
    matched_df = salted_join(
        lookups_df, partner_members_df, ["member", "b"], "left_semi"
    ).drop("member")
    combined_df = candidates_df.drop("follows").unionByName(matched_df)
    return combined_df.groupBy(*_PAIR_COLUMNS).agg(F.sum("shared").alias("shared"))


def _assign_class_representatives(large_df: DataFrame, top_k: int) -> DataFrame:
    """Return each item's large-member count and ``follows``, which is null for representatives.

    An equivalence class is identified by a 128-bit hash of its large members.
    """
    class_hashes = {f"half_{n}": bit_xor(xxhash64(lit(n), "member")) for n in range(2)}
    hashed_df = large_df.groupBy("a", "size_a").agg(
        count("*").alias("large_members"),
        *(hash_expr.alias(n) for n, hash_expr in class_hashes.items()),
    )
    class_rank = row_number().over(
        Window.partitionBy(*class_hashes).orderBy("size_a", "a")
    )
    representatives_df = hashed_df.withColumn("place", class_rank).filter(
        col("place") <= top_k + 1
    )
    ranked_df = hashed_df.join(representatives_df.select("a", "place"), "a", "left")
    return ranked_df.select(
        "a", "large_members", when(isnull("place"), True).alias("follows")
    )


def _plan_prefix_filter(
    counts_df: DataFrame, large_df: DataFrame, top_k: int, min_shared: int
) -> DataFrame:
    """Return each item's threshold (``floor``), number of skipped members and their minimum degree.

    A neighbour at the threshold shares at least ``floor * size`` members. Skipping half that many
    keeps the bound on the other candidates tight. The window holds one row per distinct degree.
    """
    thresholds_df = _rank_neighbours(counts_df, top_k, min_shared).filter(
        col("rank") == top_k
    )
    half_min_overlap = floor(col("floor") * col("size_a") / 2)
    can_skip = col("as_large") <= greatest(half_min_overlap, lit(min_shared - 1))
    degree_window = Window.partitionBy("a").orderBy(desc("reach"))
    return (
        large_df.groupBy("a", "size_a", "reach")
        .count()
        .withColumn("as_large", F.sum("count").over(degree_window))
        .join(thresholds_df.select("a", col("similarity").alias("floor")), "a", "full")
        .groupBy("a", "floor")
        .agg(
            F.max("as_large").alias("large_members"),
            F.max(when(can_skip, col("as_large"))).alias("left_out"),
            F.min(when(can_skip, col("reach"))).alias("left_out_from"),
        )
    )


def _meet(
    probes_df: DataFrame, representatives_df: DataFrame, chunk_size: int
) -> DataFrame:
    """Join each probe row to its member's class representatives, chunked to limit skew."""
    num_chunks = ceil(count("*") / max(chunk_size, 1)).alias("chunks")
    chunk_counts_df = representatives_df.groupBy("member").agg(num_chunks)
    partners_df = salted_join(representatives_df, chunk_counts_df, ["member"]).select(
        "member", "a", "size_a", pmod(F.hash("a"), col("chunks")).alias("chunk")
    )
    return (
        repeat_rows(
            salted_join(probes_df, chunk_counts_df, ["member"]), col("chunks"), "chunk"
        )
        .join(
            partners_df.withColumnsRenamed(_PARTNER_COLUMN_RENAMES), ["member", "chunk"]
        )
        .filter(col("a") != col("b"))
        .withColumn("shared", lit(1))
    )
