"""Cross-document line deduplication using a sharded minimal perfect hash.

Each line is normalized to a key by trimming ASCII whitespace and lowercasing A-Z. The distinct
128-bit key hashes are partitioned into shards. Within a shard, a minimal perfect hash indexes
arrays of fingerprints and document counts, using about seven bytes per key in total. Documents
probe these arrays by hash, so individual lines are never shuffled or joined as text.

If the index fits in task memory, every task loads it from shared storage and probes it locally.
Otherwise the index stays partitioned: probes are shuffled to their shards, which return only the
line numbers to drop. Both strategies produce the same rows.
"""

from __future__ import annotations

import io
import math
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import xxhash
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    length,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from daybook.llm import tasks
from daybook.llm.arrays import (
    to_bytes_list,
    to_list_array,
    lengths_to_offsets,
    get_parent_indices,
    find_run_starts,
)
from daybook.llm.frames import (
    row_key,
    doc_sort_key,
    stored,
    text_or_empty,
    with_struct_fields,
    join_findings,
)
from daybook.llm.perfect_hash import PerfectHash
from daybook.session import get_shuffle_partitions
from daybook.sources.scratch import release

_RESULT_SCHEMA = "n_lines long, n_dropped long, kept_text string"
# Caps the size of the broadcast shard list. Beyond this limit, the shards grow instead.
_MAX_SHARDS = 2**20


def remove_repeated_lines(
    docs: DataFrame,
    min_length: int = 10,
    min_documents: int = 2,
    shard_keys: int = 1_000_000,
    resident_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Deduplicate lines across documents, adding ``n_lines``, ``n_dropped`` and ``kept_text``.

    A line whose key has at least ``min_length`` code points and appears in ``min_documents`` or
    more documents is removed from all but the document with the smallest id. Null or empty text
    counts as one empty line, and texts are never truncated. Rows that share an id count as one
    document, and null ids sort last. Empty input returns an empty DataFrame.

    ``shard_keys`` is the target number of keys per shard, and ``resident_bytes`` is the largest
    index a task may load into memory. Neither affects the result.
    """
    if min_documents < 2:
        raise ValueError("a repeated line is in at least two documents")
    index = LineIndex.of(docs, min_length, shard_keys)
    if index.size() <= resident_bytes and index.readable_in_tasks():
        cleaned_df = _probe_local_index(docs, index, min_documents)
    else:
        cleaned_df = _probe_partitioned_index(
            docs, index, min_documents, 2 * shard_keys
        )
    return cleaned_df.withColumn("kept_text", coalesce("kept_text", text_or_empty()))


@dataclass(frozen=True)
class LineIndex:
    """Materialized index with the serialized ``arrays`` and line count (``load``) per ``shard``."""

    shards: DataFrame
    width: int
    min_length: int

    @classmethod
    def of(cls, docs: DataFrame, min_length: int, shard_keys: int) -> LineIndex:
        key_stats_df = stored(
            _hash_lines(docs, min_length)
            .groupBy("high", "low")
            .agg(
                count_distinct("doc").alias("documents"),
                F.min("doc").alias("first"),
                count("*").alias("lines"),
            )
        )
        target_shards = max(
            math.ceil(key_stats_df.count() / shard_keys),
            get_shuffle_partitions(docs.sparkSession),
        )
        num_shards = min(target_shards, _MAX_SHARDS)

        def build_shard(group_key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
            doc_counts = group["documents"].to_numpy()
            first_docs = group["first"].to_numpy()
            serialized = Shard.of(
                *_get_hash_halves(group), doc_counts, first_docs
            ).pack()
            line_count = pc.sum(group["lines"]).as_py()
            return pa.table(
                {
                    "shard": [group_key[0].as_py()],
                    "arrays": [serialized],
                    "load": [line_count],
                }
            )

        grouped = _with_shard(key_stats_df, num_shards).groupBy("shard")
        shards_df = stored(
            grouped.applyInArrow(build_shard, "shard long, arrays binary, load long")
        )
        release(key_stats_df)
        return cls(shards_df, num_shards, min_length)

    def size(self) -> int:
        """Return the total size of the serialized shards in bytes."""
        return self.shards.agg(F.sum(length("arrays"))).first()[0] or 0

    def readable_in_tasks(self) -> bool:
        """Check whether Arrow can open the index's filesystem; it supports fewer than Spark."""
        try:
            for uri in self.shards.inputFiles()[:1]:
                FileSystem.from_uri(uri)
        except (pa.ArrowException, OSError, ValueError):
            return False
        return True


@dataclass(frozen=True)
class Shard:
    """Per-slot fingerprints and document counts, plus the first document of each repeated key."""

    table: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(
        cls,
        high: np.ndarray,
        low: np.ndarray,
        doc_counts: np.ndarray,
        first_docs: np.ndarray,
    ) -> Shard:
        table = PerfectHash.of(high, low)
        order = np.argsort(table.slots(high, low))
        doc_counts = doc_counts[order].astype(np.min_scalar_type(doc_counts.max()))
        return cls(
            table,
            _compute_fingerprints(high[order]),
            doc_counts,
            first_docs[order][doc_counts > 1],
        )

    @classmethod
    def unpack(cls, serialized: bytes) -> Shard:
        buffer = io.BytesIO(serialized)
        words, sizes, *arrays = (np.load(buffer) for _ in range(5))
        return cls(PerfectHash(words, sizes), *arrays)

    def pack(self) -> bytes:
        buffer = io.BytesIO()
        table = self.table
        for array in (
            table.words,
            table.sizes,
            self.fingerprints,
            self.counts,
            self.firsts,
        ):
            np.save(buffer, array)
        return buffer.getvalue()

    def losers(
        self,
        high: np.ndarray,
        low: np.ndarray,
        doc_keys: np.ndarray,
        min_documents: int,
    ) -> np.ndarray:
        """Return the indices of the probes to drop as duplicates.

        A probe is a duplicate if its key appears in at least ``min_documents`` documents and its
        own document is not the first of them.
        """
        slots = self.table.slots(high, low)
        is_match = (slots >= 0) & (
            self.fingerprints[slots] == _compute_fingerprints(high)
        )
        frequent_indices = np.flatnonzero(
            is_match & (self.counts[slots] >= min_documents)
        )
        first_docs = self.firsts[
            np.searchsorted(self._repeated, slots[frequent_indices])
        ]
        return frequent_indices[first_docs < doc_keys[frequent_indices]]

    @cached_property
    def _repeated(self) -> np.ndarray:
        return np.flatnonzero(self.counts > 1)


class _Lines:
    """The lines of a batch of texts, flattened and indexed across the whole batch."""

    def __init__(self, texts: pa.Array):
        line_lists = pc.split_pattern(texts, "\n")
        self.lines = line_lists.flatten()
        self.bounds = line_lists.offsets.to_numpy()
        self.text_of = get_parent_indices(self.bounds)

    def keys(self, min_length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return line indices and high and low hash halves for keys that meet ``min_length``."""
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(self.lines))
        line_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
        digests = b"".join(
            map(xxhash.xxh3_128_digest, to_bytes_list(keys.take(line_indices)))
        )
        high, low = np.frombuffer(digests, "<u8").reshape(-1, 2).T.copy()
        return line_indices, high, low

    def without(self, drop_indices: np.ndarray) -> list:
        """Remove the given lines and return the ``_RESULT_SCHEMA`` columns.

        Unchanged texts are returned as null to avoid sending them back to the JVM.
        """
        keep_mask = np.ones(len(self.lines), bool)
        keep_mask[drop_indices] = False
        offsets = lengths_to_offsets(keep_mask)[self.bounds]
        line_counts = np.diff(self.bounds)
        dropped_counts = line_counts - np.diff(offsets)
        cleaned_texts = pc.binary_join(
            to_list_array(offsets, self.lines.filter(keep_mask).cast(pa.string())), "\n"
        )
        return [
            line_counts,
            dropped_counts,
            pc.if_else(dropped_counts > 0, cleaned_texts, None),
        ]


def _probe_local_index(
    docs: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    uris = tuple(index.shards.inputFiles())
    num_shards = index.width
    min_length = index.min_length

    def deduplicate_lines(texts, doc_keys):
        shards = _load_resident_shards(uris)
        lines = _Lines(texts)
        line_indices, high, low = lines.keys(min_length)
        line_doc_keys = doc_keys.to_numpy()[lines.text_of[line_indices]]
        shard_ids = low.view(np.int64) % num_shards
        order = np.argsort(shard_ids)
        drop_mask = np.zeros(len(line_indices), bool)
        for group in np.split(order, find_run_starts(shard_ids[order]))[1:]:
            shard = shards[shard_ids[group[0]]]
            drop_mask[
                group[
                    shard.losers(
                        high[group], low[group], line_doc_keys[group], min_documents
                    )
                ]
            ] = True
        return lines.without(line_indices[drop_mask])

    results = tasks.map_rows(
        docs.sparkSession,
        deduplicate_lines,
        _RESULT_SCHEMA,
        text_or_empty(),
        doc_sort_key(),
        slice_bytes=2**22,
    )
    return with_struct_fields(docs, results)


def _probe_partitioned_index(
    docs: DataFrame, index: LineIndex, min_documents: int, probes_per_task: int
) -> DataFrame:
    """Cogroup probes with shards, salting skewed shards to about ``probes_per_task`` per replica."""
    num_replicas = ceil(col("load") / probes_per_task)
    replicas_df = index.shards.withColumn(
        "copy", explode(sequence(lit(0), num_replicas - 1))
    )
    probes_df = (
        _with_shard(_hash_lines(docs, index.min_length), index.width)
        .join(
            broadcast(index.shards.select("shard", num_replicas.alias("ways"))), "shard"
        )
        .withColumn("copy", pmod(xxhash64("row", "line"), col("ways")))
        .drop("ways")
    )

    def probe_shard(probes: pa.Table, shard_table: pa.Table) -> pa.Table:
        shard = Shard.unpack(shard_table["arrays"][0].as_py())
        drop_indices = shard.losers(
            *_get_hash_halves(probes), probes["doc"].to_numpy(), min_documents
        )
        return probes.select(["doc", "row", "line"]).take(drop_indices)

    def drop_lines(texts, line_numbers):
        lines = _Lines(texts)
        counts = pc.list_value_length(line_numbers).fill_null(0).to_numpy()
        return lines.without(
            np.repeat(lines.bounds[:-1], counts) + line_numbers.flatten().to_numpy()
        )

    duplicates_df = (
        probes_df.groupBy("shard", "copy")
        .cogroup(replicas_df.groupBy("shard", "copy"))
        .applyInArrow(probe_shard, "doc long, row long, line int")
    )
    return join_findings(
        docs,
        duplicates_df.withColumnRenamed("line", "finding"),
        lambda line_numbers: tasks.map_rows(
            docs.sparkSession, drop_lines, _RESULT_SCHEMA, text_or_empty(), line_numbers
        ),
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    def hash_batch(texts, doc_keys, row_keys):
        lines = _Lines(texts)
        line_indices, high, low = lines.keys(min_length)
        text_indices = lines.text_of[line_indices]
        line_numbers = line_indices - lines.bounds[text_indices]
        return [
            high.view(np.int64),
            low.view(np.int64),
            doc_keys.take(text_indices),
            row_keys.take(text_indices),
            line_numbers,
        ]

    return tasks.flat_map(
        docs.select(text_or_empty(), doc_sort_key(), row_key()),
        hash_batch,
        "high long, low long, doc long, row long, line int",
    )


@lru_cache(maxsize=1)
def _load_resident_shards(uris: tuple[str, ...]) -> dict[int, Shard]:
    shards = {}
    for uri in uris:
        filesystem, path = FileSystem.from_uri(uri)
        with pq.ParquetFile(path, filesystem=filesystem) as parquet_file:
            rows = parquet_file.read(["shard", "arrays"], use_threads=False).to_pylist()
        shards |= {row["shard"]: Shard.unpack(row["arrays"]) for row in rows}
    return shards


def _with_shard(hashes_df: DataFrame, num_shards: int) -> DataFrame:
    return hashes_df.withColumn("shard", pmod("low", lit(num_shards)))


def _get_hash_halves(hashes: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return hashes["high"].to_numpy().view(np.uint64), hashes["low"].to_numpy().view(
        np.uint64
    )


def _compute_fingerprints(high: np.ndarray) -> np.ndarray:
    return (high >> 32).astype(np.uint32)
