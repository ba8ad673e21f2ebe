"""Cross-document substring deduplication using prefix-partitioned suffix trees.

The full suffix tree of the corpus is never built. Suffixes (see ``suffix_tree``) are partitioned by
their first words, and each task builds the subtrees for a group of prefixes that fits in memory.

1. Only hashes are shuffled at first. A prefix unique to one document cannot produce a repeat across
   documents. Suffixes with identical context share a leaf, so all except those in the document with
   the lowest id are marked as duplicates immediately. This resolves nearly all suffixes.
2. Suffixes under a branching prefix are extracted with the words of their windows and grouped.
3. A prefix with too many suffixes for one group is extended: the suffixes are split by how far back
   their windows start, which gives each part a longer common phrase, and go through step 1 again.
   This terminates at the latest when the prefix is a full window and needs no subtree.
4. The ranges found by the subtrees are merged into maximal repeats within each document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    split,
    struct,
    xxhash64,
)

from daybook.llm import tasks
from daybook.llm.arrays import concat_ranges
from daybook.llm.frames import (
    row_key,
    doc_sort_key,
    stored,
    text_or_empty,
    join_findings,
)
from daybook.llm.suffix_tree import Anchors, find_repeated_windows
from daybook.llm.words import SPAN_TYPE, Words
from daybook.operators.skew import SALT, Salting, salted_join
from daybook.session import get_shuffle_partitions
from daybook.sources.scratch import release

_RESULT_SCHEMA = (
    f"n_words long, n_removed long, removed_spans array<{SPAN_TYPE}>, kept_text string"
)
_RANGE_SCHEMA = "doc long, row long, start int, end int"
# Below this many suffixes, splitting a prefix costs more than the skew it would remove.
_SMALL_GROUP_SIZE = 256
_GROUPS_PER_TASK = 4


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, group_size: int = 10_000
) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``removed_spans`` and ``kept_text`` to each row.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it
    is among ``window`` consecutive words that also occur in a document with a lower id. Spans are
    end-exclusive word offsets; ``kept_text`` is the remaining words joined by single spaces.

    Null or empty text has no words, and long texts are never truncated. Repeats within a document
    are kept. Rows with the same id are not deduplicated against each other, and null ids sort last.
    Empty input produces empty output. ``group_size`` is the approximate maximum number of suffixes
    per subtree; it bounds task memory and does not affect the result.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    prefix_words = math.ceil(0.3 * window)
    texts = docs.select("doc_id", "text")
    anchors = _find_anchor_suffixes(texts, window, prefix_words)
    suffixes = _attach_context(texts, anchors.filter("NOT copy"), window, prefix_words)
    ranges_by_depth = _find_repeats_by_depth(suffixes, window, prefix_words, group_size)
    duplicate_ranges = reduce(
        DataFrame.union, ranges_by_depth, _select_duplicate_ranges(anchors)
    )
    release(suffixes)

    def remove_spans(texts, spans):
        words = Words(texts)
        starts, ends = words.covered(*words.from_spans(spans))
        merged_spans, num_removed = words.to_spans(starts, ends)
        kept_indices = np.delete(
            np.arange(len(words)), concat_ranges(starts, ends - starts)
        )
        return [
            words.counts,
            num_removed,
            merged_spans,
            words.joined(kept_indices, words.counts - num_removed),
        ]

    return join_findings(
        docs,
        duplicate_ranges.select("doc", "row", struct("start", "end").alias("finding")),
        lambda spans: tasks.map_rows(
            docs.sparkSession, remove_spans, _RESULT_SCHEMA, text_or_empty(), spans
        ),
    )


def _find_anchor_suffixes(docs: DataFrame, window: int, prefix_words: int) -> DataFrame:
    """Return possible duplicate suffixes as hashes and their windows' ``start`` and ``end``."""

    def hash_anchors(texts, doc_keys, row_keys):
        words = Words(texts)
        anchors = Anchors.of(words, window, prefix_words)
        text_indices = words.text_of(anchors.starts)
        spans = (
            bound - words.bounds[text_indices]
            for bound in (anchors.starts, anchors.ends)
        )
        digests = anchors.digests(words, window)
        return [
            anchors.prefixes,
            digests,
            doc_keys.take(text_indices),
            row_keys.take(text_indices),
            *spans,
        ]

    keyed_df = docs.select(text_or_empty(), doc_sort_key(), row_key())
    all_suffixes = stored(
        tasks.flat_map(
            keyed_df, hash_anchors, f"prefix long, digest long, {_RANGE_SCHEMA}"
        )
    )
    candidate_suffixes = _classify_suffixes(all_suffixes)
    release(all_suffixes)
    return candidate_suffixes


def _classify_suffixes(suffixes: DataFrame) -> DataFrame:
    """Materialize suffixes that are a ``copy`` of an earlier document's or need a subtree search.

    Hot prefixes are salted across tasks. Their unresolved suffixes are regrouped in the subtree.
    """
    salting = Salting.of(suffixes, ["prefix"])
    by_prefix = Window.partitionBy("prefix", SALT)
    by_leaf = Window.partitionBy("prefix", SALT, "digest")
    is_shared, has_branches = (
        F.min(c).over(by_prefix) < F.max(c).over(by_prefix) for c in ("doc", "digest")
    )
    return stored(
        salting.deal(suffixes)
        .withColumn("contested", salting.is_hot | (is_shared & has_branches))
        .withColumn("shared", is_shared)
        .filter("contested OR shared")
        .withColumn("copy", col("doc") > F.min("doc").over(by_leaf))
        .filter("contested OR copy")
        .select(*suffixes.columns, "copy")
    )


def _attach_context(
    docs: DataFrame, anchors: DataFrame, window: int, prefix_words: int
) -> DataFrame:
    """Materialize each suffix with its windows' words (``context``) and offset in them (``lead``)."""

    def extract_contexts(texts, doc_keys, row_keys, target_starts):
        words = Words(texts)
        all_anchors = Anchors.of(words, window, prefix_words)
        text_indices = pc.list_parent_indices(target_starts).to_numpy()
        offsets = words.bounds[text_indices]
        anchor_indices = np.searchsorted(
            all_anchors.starts, np.sort(offsets + target_starts.flatten().to_numpy())
        )
        positions, hashes, starts, ends = (
            values[anchor_indices] for values in all_anchors
        )
        contexts = words.joined(concat_ranges(starts, ends - starts), ends - starts)
        return [
            hashes,
            doc_keys.take(text_indices),
            row_keys.take(text_indices),
            starts - offsets,
            positions - starts,
            contexts,
        ]

    starts = anchors.withColumnRenamed("start", "finding")
    joined_df = join_findings(
        docs, starts, lambda target_starts: struct(target_starts.alias("wanted"))
    )
    keyed_df = joined_df.dropna(subset="wanted").select(
        text_or_empty(), doc_sort_key(), row_key(), "wanted"
    )
    schema = "prefix long, doc long, row long, start int, lead int, context string"
    return stored(tasks.flat_map(keyed_df, extract_contexts, schema))


def _find_repeats_by_depth(
    suffixes: DataFrame, window: int, prefix_words: int, group_size: int
) -> Iterator[DataFrame]:
    """Yield materialized ranges of repeated words for each prefix length that is needed."""
    num_partitions = get_shuffle_partitions(suffixes.sparkSession)
    for windows_per_part in (math.isqrt(window - prefix_words + 1), 1):
        count = suffixes.count()
        max_suffixes = min(group_size, max(count // num_partitions, _SMALL_GROUP_SIZE))
        hot_prefixes = stored(
            suffixes.groupBy("prefix").count().filter(col("count") > max_suffixes)
        )
        regular_suffixes, hot_suffixes = (
            suffixes.join(hot_prefixes, "prefix", how) for how in ("anti", "semi")
        )
        yield stored(_subtree_repeats(regular_suffixes, count, window, group_size))
        if hot_prefixes.isEmpty():
            return
        extended_df = _classify_suffixes(
            _extend_prefixes(hot_suffixes, window, windows_per_part)
        )
        yield _select_duplicate_ranges(extended_df)
        suffixes = extended_df.filter("NOT copy")
    first_docs = suffixes.groupBy("context").agg(F.min("doc").alias("first"))
    joined_df = salted_join(suffixes, first_docs, ["context"])
    yield stored(
        _select_duplicate_ranges(
            joined_df.withColumn("copy", col("doc") > col("first"))
        )
    )


def _subtree_repeats(
    suffixes: DataFrame, count: int, window: int, group_size: int
) -> DataFrame:
    def find_group_repeats(group: pa.Table) -> pa.Table:
        context_starts, anchor_offsets, doc_keys = (
            group[name].to_numpy() for name in ("start", "lead", "doc")
        )
        repeated, starts, ends = find_repeated_windows(
            group["context"].combine_chunks(), anchor_offsets, doc_keys, window
        )
        spans = [
            (context_starts[repeated] + offsets).astype(np.int32)
            for offsets in (starts, ends)
        ]
        return pa.table(
            [doc_keys[repeated], group["row"].take(repeated), *spans],
            ["doc", "row", "start", "end"],
        )

    min_groups = _GROUPS_PER_TASK * get_shuffle_partitions(suffixes.sparkSession)
    num_groups = max(math.ceil(count / group_size), min_groups)
    return (
        suffixes.withColumn("group", pmod("prefix", lit(num_groups)))
        .groupBy("group")
        .applyInArrow(find_group_repeats, _RANGE_SCHEMA)
    )


def _select_duplicate_ranges(suffixes: DataFrame) -> DataFrame:
    return suffixes.filter("copy").select("doc", "row", "start", "end")


def _extend_prefixes(
    suffixes: DataFrame, window: int, windows_per_part: int
) -> DataFrame:
    """Split each suffix's windows into parts, each keyed by the longer phrase its windows share.

    Part ``i`` contains the windows whose lookback from the suffix begins at ``i * windows_per_part``
    words. Identical windows have the same lookback, so they are assigned to the same part.
    """
    words = col("words")
    anchor_offset = col("lead")
    lookback = col("back")
    last_window = size(words) - window
    min_lookback = anchor_offset - last_window
    part_lookbacks = sequence(
        min_lookback - min_lookback % windows_per_part,
        anchor_offset,
        lit(windows_per_part),
    )
    prefix_start = anchor_offset - lookback
    first = greatest(prefix_start - windows_per_part + 1, lit(0))
    last = least(prefix_start, last_window)
    return (
        suffixes.withColumn("words", split("context", " "))
        .withColumn("back", explode(part_lookbacks))
        .select(
            xxhash64(
                F.slice(words, prefix_start + 1, window - windows_per_part + 1)
            ).alias("prefix"),
            "doc",
            "row",
            (col("start") + first).alias("start"),
            (col("start") + last + window).alias("end"),
            (prefix_start - first).alias("lead"),
            array_join(F.slice(words, first + 1, last - first + window), " ").alias(
                "context"
            ),
        )
        .withColumn("digest", xxhash64("context"))
    )
