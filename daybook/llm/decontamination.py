"""Detect and remove benchmark contamination in training documents.

Texts are normalised to words by lowercasing A-Z and splitting on non-alphanumeric ASCII characters.
The windows (word n-grams) of all benchmark items are broadcast as a hash index. Each task slides a
window over its documents, probes the index, and verifies every match word by word, so hash
collisions never cause false positives. No shuffle is needed if the index fits in one broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_sort,
    array_union,
    coalesce,
    col,
    concat_ws,
    flatten,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from daybook.llm import tasks
from daybook.llm.arrays import to_list_array, concat_ranges, find_run_starts
from daybook.llm.frames import (
    unique_column_name,
    row_key,
    doc_sort_key,
    stored,
    text_or_empty,
    with_struct_fields,
    join_findings,
)
from daybook.llm.words import SPAN_TYPE, Words, byte_class

WINDOW_WORDS = 10
BROADCAST_BYTES = 8 * 2**20

_WORD_BYTES = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_RESULT_SCHEMA = f"n_words long, n_hit long, hit_spans array<{SPAN_TYPE}>, item_ids array<string>, clean_text string"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` and ``clean_text`` to each row.

    ``benchmark`` has ``item_id`` and ``text``. A window is ``window`` consecutive words of an item,
    or the whole item if it is shorter. A document word is a hit if it falls in a matching window.
    Spans are end-exclusive word offsets, item ids are sorted as strings, and ``clean_text`` is the
    text with the spans removed.

    Each row is checked independently and in full, regardless of its id or any duplicates. Null or
    empty text has no words and is left unchanged. An item without words matches nothing, and one
    with a null id can match but is omitted from ``item_ids``. Either input may be empty.

    A benchmark larger than ``broadcast_bytes`` is split into partitions of at most that size, and
    the documents are scanned once per partition. Only the matches are materialized between scans,
    and they are joined back to the documents once. Partitioning does not change the result.
    """
    scanned, result_col = _scan(docs, benchmark, window, broadcast_bytes)
    results = col(result_col).withField(
        "clean_text", coalesce(col(result_col)["clean_text"], "text")
    )
    return with_struct_fields(scanned, results).drop(result_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the rows in which ``find_contamination`` finds no match, unchanged."""
    scanned, result_col = _scan(docs, benchmark, window, broadcast_bytes)
    return scanned.where(col(result_col)["n_hit"] == 0).drop(result_col)


@dataclass(frozen=True)
class _FixedLengthWindowIndex:
    """Index of distinct windows of one length, mapping hashes to windows and windows to items."""

    length: int
    hashes: pd.Index
    window_bounds: np.ndarray
    first_words: np.ndarray
    item_bounds: np.ndarray
    items: np.ndarray

    @classmethod
    def of(
        cls, words: Words, starts: np.ndarray, length: int
    ) -> _FixedLengthWindowIndex:
        hashes = words.window_hashes(length)[starts]
        order = np.argsort(hashes, kind="stable")
        hashes, starts = hashes[order], starts[order]
        is_new = np.ones(len(starts), bool)
        ties = np.flatnonzero(hashes[1:] == hashes[:-1])
        is_new[ties + 1] = ~_word_ranges_equal(
            words, starts[ties], words, starts[ties + 1], length
        )
        items = words.text_of(starts).astype(np.int32)
        is_new_pair = is_new | (np.diff(items, prepend=-1) != 0)
        hash_starts = find_run_starts(hashes[is_new])
        return cls(
            length,
            pd.Index(hashes[is_new][hash_starts]),
            np.append(hash_starts, is_new.sum()).astype(np.int32),
            starts[is_new].astype(np.int32),
            np.append(np.flatnonzero(is_new[is_new_pair]), is_new_pair.sum()).astype(
                np.int32
            ),
            items[is_new_pair],
        )


class BenchmarkWindowIndex:
    """Index of all windows in a set of benchmark items, with the words needed to verify matches."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window: int):
        words = _split_words(texts)
        self.item_ids = item_ids
        self.words = words.take(np.arange(len(words)))
        starts_by_length = {
            n: words.bounds[:-1][words.counts == n] for n in range(1, window)
        }
        starts_by_length[window] = words.window_starts(window)
        self.lengths = [
            _FixedLengthWindowIndex.of(words, starts, n)
            for n, starts in starts_by_length.items()
            if len(starts)
        ]

    def occurrences(self, words: Words) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield match starts, match ends and paired text and item indices per window length."""
        for index in self.lengths:
            buckets = index.hashes.get_indexer(words.window_hashes(index.length))
            starts = np.flatnonzero(buckets >= 0)
            starts = starts[
                starts + index.length <= words.bounds[words.text_of(starts) + 1]
            ]
            starts, windows = _explode_lists(
                starts, buckets[starts], index.window_bounds
            )
            is_match = _word_ranges_equal(
                words, starts, self.words, index.first_words[windows], index.length
            )
            starts = starts[is_match]
            windows = windows[is_match]
            packed_pairs = np.unique(words.text_of(starts) << 32 | windows)
            text_indices, item_positions = _explode_lists(
                packed_pairs >> 32, packed_pairs & 0xFFFFFFFF, index.item_bounds
            )
            yield starts, starts + index.length, text_indices, index.items[
                item_positions
            ]


def _scan(
    docs: DataFrame, benchmark: DataFrame, window: int, max_bytes: int
) -> tuple[DataFrame, str]:
    """Return the documents with a ``_RESULT_SCHEMA`` struct column, and that column's name."""
    if window < 1:
        raise ValueError("a window has at least one word")
    result_col = unique_column_name(docs, "found")
    scan_col = unique_column_name(docs, "fresh")
    spans = array().cast(f"array<{SPAN_TYPE}>")
    ids = array().cast("array<string>")
    *prior_partitions, last_partition = _partition_benchmark(benchmark, max_bytes)
    if prior_partitions:
        findings = reduce(
            DataFrame.union,
            (
                _find_benchmark_matches(docs, partition, window)
                for partition in prior_partitions
            ),
        )
        docs = join_findings(
            docs, findings, lambda matches: struct(matches.alias(result_col))
        )
        spans = coalesce(flatten(col(result_col)["hit_spans"]), spans)
        ids = coalesce(flatten(col(result_col)["item_ids"]), ids)
    all_ids = array_sort(array_compact(array_union(ids, col(scan_col)["item_ids"])))
    scanned = docs.withColumn(
        scan_col,
        _scan_for_matches(docs, _broadcast_window_index(last_partition, window), spans),
    )
    return (
        scanned.withColumn(
            result_col, col(scan_col).withField("item_ids", all_ids)
        ).drop(scan_col),
        result_col,
    )


def _find_benchmark_matches(
    docs: DataFrame, partition: DataFrame, window: int
) -> DataFrame:
    """Materialize the spans and item ids of each document that matches a benchmark partition."""
    index_bc = _broadcast_window_index(partition, window)
    hits = _scan_for_matches(docs, index_bc, array().cast(f"array<{SPAN_TYPE}>"))
    findings = stored(
        docs.select(doc_sort_key(), row_key(), hits.alias("hits"))
        .where("hits.n_hit > 0")
        .select(
            "doc", "row", struct("hits.hit_spans", "hits.item_ids").alias("finding")
        )
    )
    index_bc.destroy()
    return findings


def _broadcast_window_index(partition: DataFrame, window: int) -> Broadcast:
    columns = [column.combine_chunks() for column in partition.toArrow().columns]
    return partition.sparkSession.sparkContext.broadcast(
        BenchmarkWindowIndex(*columns, window)
    )


def _partition_benchmark(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Hash-partition the distinct items, verifying that each partition fits in ``max_bytes``."""
    items = benchmark.select(col("item_id").cast("string"), text_or_empty()).distinct()
    size = octet_length(concat_ws(" ", "item_id", "text"))
    total, largest = (
        value or 0 for value in items.agg(F.sum(size), F.max(size)).first()
    )
    if largest > max_bytes:
        raise ValueError(
            f"a benchmark item has {largest} bytes; raise broadcast_bytes to hold it"
        )
    if total <= max_bytes:
        return [items]
    n_partitions = math.ceil(total / max_bytes)
    while True:
        partition_id = pmod(xxhash64("item_id", "text"), lit(n_partitions))
        if (
            items.groupBy(partition_id)
            .agg(F.sum(size).alias("size"))
            .where(f"size > {max_bytes}")
            .isEmpty()
        ):
            return [items.where(partition_id == i) for i in range(n_partitions)]
        n_partitions += n_partitions // 4 + 1


def _scan_for_matches(
    docs: DataFrame, index_bc: Broadcast, prior_spans_col: Column
) -> Column:
    def scan_batch(texts, prior_spans):
        words = _split_words(texts)
        empty = np.zeros(0, np.int64)
        matches = [
            (*words.from_spans(prior_spans), empty, empty),
            *index_bc.value.occurrences(words),
        ]
        starts, ends, text_indices, item_indices = map(np.concatenate, zip(*matches))
        starts, ends = words.covered(starts, ends)
        spans, n_hit = words.to_spans(starts, ends)
        packed_pairs = np.unique(text_indices << 32 | item_indices)
        ids = to_list_array(
            np.searchsorted(packed_pairs >> 32, np.arange(len(texts) + 1)),
            index_bc.value.item_ids.take(packed_pairs & 0xFFFFFFFF),
        )
        return [
            words.counts,
            n_hit,
            spans,
            ids,
            _remove_word_ranges(texts, words, starts, ends),
        ]

    return tasks.map_rows(
        docs.sparkSession, scan_batch, _RESULT_SCHEMA, text_or_empty(), prior_spans_col
    )


def _remove_word_ranges(
    texts: pa.Array, words: Words, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove word ranges from the texts. Unchanged texts are null to avoid sending them back."""
    cleaned = [None] * len(texts)
    text_indices = words.text_of(starts)
    for spans in np.split(np.arange(len(starts)), find_run_starts(text_indices))[1:]:
        text_index = text_indices[spans[0]]
        raw, text_start = (
            texts[text_index].as_buffer().to_pybytes(),
            words.text_starts[text_index],
        )
        keep_starts = [0, *(words.ends[ends[spans] - 1] - text_start)]
        keep_ends = [*(words.starts[starts[spans]] - text_start), len(raw)]
        cleaned[text_index] = b"".join(
            raw[start:end] for start, end in zip(keep_starts, keep_ends)
        )
    return pa.array(cleaned, pa.binary()).view(pa.string())


def _split_words(texts: pa.Array) -> Words:
    return Words(pc.ascii_lower(texts), _WORD_BYTES)


def _explode_lists(
    keys: np.ndarray, list_indices: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Explode the selected lists, returning each element's list key and flat position."""
    sizes = offsets[list_indices + 1] - offsets[list_indices]
    return np.repeat(keys, sizes), concat_ranges(offsets[list_indices], sizes)


def _word_ranges_equal(
    left: Words,
    left_starts: np.ndarray,
    right: Words | pa.Array,
    right_starts: np.ndarray,
    length: int,
) -> np.ndarray:
    all_equal = np.ones(len(left_starts), bool)
    for offset in range(length):
        equal = pc.equal(
            left.take(left_starts + offset), right.take(right_starts + offset)
        )
        all_equal &= equal.to_numpy(zero_copy_only=False)
    return all_equal
