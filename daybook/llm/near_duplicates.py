"""Near-duplicate document clustering using MinHash LSH and exact Jaccard verification.

Buckets are never expanded into all pairs, and their size is never capped.

1. Documents with identical shingle sets are linked directly, and one representative moves on to
   the next stage.
2. Each bucket member is verified against a pivot, the bucket's most central member. A bucket is
   resolved if all its members then belong to the same connected component.
3. Members of unresolved buckets go through an exact prefix filter, which generates only
   cross-component pairs that could still meet the threshold. These pairs are also verified.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc_nulls_first,
    explode,
    expr,
    inline,
    nullif,
    row_number,
    struct,
    when,
    xxhash64,
)

from daybook.llm import tasks
from daybook.llm.arrays import to_list_array, lengths_to_offsets, get_parent_indices
from daybook.llm.components import (
    compose_root_mappings,
    find_contracted_roots,
    relabel_with_roots,
    find_star_roots,
)
from daybook.llm.frames import (
    unique_column_name,
    row_key,
    doc_sort_key,
    stored,
    text_or_empty,
)
from daybook.llm.minhash import MinHash
from daybook.operators.skew import Salting, salted_join
from daybook.sources.scratch import release


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Texts are tokenized on ASCII whitespace with A-Z lowercased, and are never truncated.
    ``component_id`` is the smallest id in a connected component of similar texts, and the document
    with that id is marked ``kept``. Null or empty text has no shingles and matches nothing. Rows
    that share an id count as one document, which can be linked through any of their texts. Rows
    with a null id are never linked and are always kept. Empty input returns an empty DataFrame.
    """
    return _assign_components(docs, minhash).drop("row")


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the full rows that ``find_near_duplicates`` keeps, deduplicated by id and text."""
    doc_col, row_col, rank_col = (
        unique_column_name(docs, name) for name in ("doc", "row", "place")
    )
    duplicates_df = (
        _assign_components(docs, minhash)
        .filter(~col("kept"))
        .select(doc_sort_key(), "row")
        .toDF(doc_col, row_col)
    )
    tie_breaker = xxhash64(struct("*").cast("string"))
    return (
        docs.withColumns(
            {doc_col: doc_sort_key(), row_col: row_key(), rank_col: tie_breaker}
        )
        .withColumn(
            rank_col,
            row_number().over(Window.partitionBy(doc_col, row_col).orderBy(rank_col)),
        )
        .filter(col(rank_col) == 1)
        .join(duplicates_df, [doc_col, row_col], "left_anti")
        .drop(doc_col, row_col, rank_col)
    )


def _assign_components(docs: DataFrame, minhash: MinHash) -> DataFrame:
    docs = docs.select(text_or_empty(), col("doc_id").cast("long"), row_key())
    sketches_df = _with_representative_id(_compute_sketches(docs, minhash))
    eligible_df = sketches_df.filter("doc_id IS NOT NULL AND n_shingles > 0")
    exact_edges_df = eligible_df.filter("doc_id != first").select("doc_id", "first")

    members_df = _get_bucket_members(eligible_df.filter("doc_id = first"))
    bucket_salting = Salting.of(members_df, ["bucket"])
    texts = stored(
        docs.dropDuplicates(["row"]).join(_pivots(members_df, bucket_salting), "row")
    )
    pivot_edges_df = _verified(
        texts.withColumn("other", explode("pivots")), texts, minhash
    )
    roots_df = find_star_roots(pivot_edges_df.union(exact_edges_df))

    unresolved_df = texts.select("row", "text").join(
        _find_unresolved_members(members_df, bucket_salting, roots_df), "row"
    )
    merged_roots_df = _merge_remaining_components(stored(unresolved_df), minhash)
    release(members_df, texts, pivot_edges_df)

    components_df = sketches_df.select(
        "doc_id", "row", "n_shingles", col("doc_id").alias("component_id")
    )
    components_df = relabel_with_roots(
        components_df, "component_id", compose_root_mappings(roots_df, merged_roots_df)
    )
    return components_df.withColumn(
        "kept", col("doc_id").eqNullSafe(col("component_id"))
    )


def _compute_sketches(docs: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batch(texts, doc_ids, row_keys):
        shingle_sets = minhash.shingle_sets(texts)
        digests = [
            xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
        ]
        buckets = to_list_array(
            minhash.bands * np.arange(len(shingle_sets) + 1),
            minhash.buckets(shingle_sets).ravel(),
        )
        return [doc_ids, row_keys, list(map(len, shingle_sets)), digests, buckets]

    schema = (
        "doc_id long, row long, n_shingles long, digest binary, buckets array<long>"
    )
    return stored(tasks.flat_map(docs, sketch_batch, schema))


def _with_representative_id(sketches_df: DataFrame) -> DataFrame:
    """Add ``first``, the smallest id with the same shingle set, and materialize the result.

    A very common set is salted and gets one representative per salt value. Those representatives
    are linked later because they share the same buckets.
    """
    salting = Salting.of(sketches_df, ["digest"])
    result_df = stored(salting.with_aggregates(sketches_df, first=F.min("doc_id")))
    release(sketches_df)
    return result_df


def _get_bucket_members(sketches_df: DataFrame) -> DataFrame:
    """Materialize the members of buckets with a ``size`` of at least two.

    A member's ``centrality`` is the sum of its bucket sizes. The size of a hot bucket is estimated
    from a single salted group.
    """
    entries_df = sketches_df.select(explode("buckets").alias("bucket"), "doc_id", "row")
    salting = Salting.of(entries_df, ["bucket"])
    estimated_size = col("size") * when(salting.is_hot, salting.ways + 1).otherwise(1)
    member_buckets = collect_set(struct("bucket", "size")).alias("own")
    return stored(
        salting.with_aggregates(entries_df, size=count("*"))
        .withColumn("size", estimated_size)
        .filter("size > 1")
        .groupBy("row", "doc_id")
        .agg(member_buckets, F.sum("size").alias("centrality"))
        .select("row", "doc_id", "centrality", inline("own"))
    )


def _pivots(members_df: DataFrame, bucket_salting: Salting) -> DataFrame:
    """For each ``row``, collect the most central member of each of its buckets, except itself."""
    pivot = F.max(struct("centrality", "row"))["row"].alias("pivot")
    return (
        bucket_salting.join(
            members_df.select("bucket", "row"), members_df.groupBy("bucket").agg(pivot)
        )
        .groupBy("row")
        .agg(collect_set(nullif("pivot", "row")).alias("pivots"))
    )


def _find_unresolved_members(
    members_df: DataFrame, bucket_salting: Salting, roots_df: DataFrame
) -> DataFrame:
    """Return ``row`` and ``component`` for members of buckets that may span multiple components.

    Buckets of size two are already fully verified. Hot buckets are always treated as unresolved.
    """
    components_df = members_df.filter("size > 2").select(
        "bucket", "row", col("doc_id").alias("component")
    )
    min_max_aggs = {"least": F.min("component"), "greatest": F.max("component")}
    return (
        bucket_salting.with_aggregates(
            relabel_with_roots(components_df, "component", roots_df), **min_max_aggs
        )
        .filter((col("least") < col("greatest")) | bucket_salting.is_hot)
        .groupBy("row")
        .agg(F.min("component").alias("component"))
    )


def _merge_remaining_components(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Merge components that contain similar texts and return their root mapping.

    ``texts`` must be materialized, and is released before returning.
    """
    prefixes_df = _select_prefix_shingles(texts, minhash)
    pairs_df = stored(_find_cross_component_pairs(prefixes_df).distinct())
    component_texts_df = texts.withColumnRenamed("component", "doc_id")
    candidates_df = salted_join(pairs_df, component_texts_df, ["row"])
    edges_df = _verified(
        candidates_df, component_texts_df, minhash, Salting.of(pairs_df, ["other"])
    )
    roots_df = find_contracted_roots(edges_df)
    release(texts, prefixes_df, pairs_df, edges_df)
    return roots_df


def _select_prefix_shingles(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Materialize each text's prefix: shingles that could be the rarest it shares with a match.

    Only shingles that are hot or appear in multiple components are considered. With these ordered
    from rare to common, the number remaining from a given shingle onward is an upper bound on the
    overlap. That bound determines ``reach``, the maximum ``size`` of a matching text.
    """

    def explode_shingles(texts, row_keys, component_ids):
        shingle_sets = minhash.shingle_sets(texts)
        sizes = np.array(list(map(len, shingle_sets)))
        text_indices = get_parent_indices(lengths_to_offsets(sizes))
        shingles = np.concatenate(shingle_sets).view(np.int64)
        return [
            shingles,
            row_keys.take(text_indices),
            component_ids.take(text_indices),
            sizes[text_indices],
        ]

    shingles_df = stored(
        tasks.flat_map(
            texts.select("text", "row", "component"),
            explode_shingles,
            "shingle long, row long, component long, size long",
        )
    )
    salting = Salting.of(shingles_df, ["shingle"])
    shingle_stats_df = salting.with_aggregates(
        shingles_df,
        uses=count("*"),
        least=F.min("component"),
        greatest=F.max("component"),
    )
    frequency_window = Window.partitionBy("row").orderBy(
        desc_nulls_first("uses"), "shingle"
    )
    prefixes_df = stored(
        shingle_stats_df.filter((col("least") < col("greatest")) | salting.is_hot)
        .withColumn("uses", when(~salting.is_hot, col("uses")))
        .withColumn("rest", row_number().over(frequency_window).cast("long"))
        .filter(f"100 * rest >= {minhash.percent} * size")
        .withColumn(
            "reach",
            expr(f"rest * {100 + minhash.percent} div {minhash.percent} - size"),
        )
        .select("shingle", "row", "component", "size", "reach")
    )
    release(shingles_df)
    return prefixes_df


def _find_cross_component_pairs(prefixes_df: DataFrame) -> DataFrame:
    """Find cross-component pairs that share a prefix shingle and satisfy both size bounds.

    Each text is first joined to per-component summaries for the shingle, and then only to members
    of the components it could match. This avoids generating pairs within a component.
    """
    smaller_df = prefixes_df.filter("size <= reach").toDF(
        "shingle", "other", "other_component", "other_size", "other_reach"
    )
    summaries_df = smaller_df.groupBy("shingle", "other_component").agg(
        F.min("other_size").alias("other_size"),
        F.max("other_reach").alias("other_reach"),
    )
    size_filter = "other_size <= least(size, reach) AND size <= other_reach"
    return (
        salted_join(prefixes_df, summaries_df, ["shingle"])
        .filter(f"component != other_component AND {size_filter}")
        .drop("other_size", "other_reach")
        .join(smaller_df, ["shingle", "other_component"])
        .filter(f"{size_filter} AND (other_size < size OR other < row)")
        .select("row", "other")
    )


def _verified(
    candidates_df: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
    salting: Salting | None = None,
) -> DataFrame:
    """Verify each candidate against its ``other`` row and materialize matches as id pairs."""

    def verify_pairs(texts, other_texts, leaf_ids, hub_ids):
        set_pairs = zip(minhash.shingle_sets(texts), minhash.shingle_sets(other_texts))
        is_similar = [minhash.similar(left, right) for left, right in set_pairs]
        return [leaf_ids.filter(is_similar), hub_ids.filter(is_similar)]

    other_df = texts.select("row", "doc_id", "text").toDF("other", "hub", "other_text")
    joined_df = (salting or Salting.of(candidates_df, ["other"])).join(
        candidates_df.drop("pivots"), other_df
    )
    pairs_df = joined_df.select("text", "other_text", "doc_id", "hub")
    return stored(tasks.flat_map(pairs_df, verify_pairs, "leaf long, hub long"))
