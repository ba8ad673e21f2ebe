"""Read and write a corpus as a single entropy-coded stream of token ids, ordered by ``doc_id``.

``<path>/blocks`` holds one Parquet file per shard (a range of document ids). Each row is a ``rans``
block of whole documents, with their ids and lengths and the block's offset in its shard. Parquet is
only a container: it provides Spark's commit protocol and lets any task decode any block.
``<path>/manifest.json`` holds the frequency table, each shard's start offset in the stream, and a
hash of the file names. It is written last, so a missing manifest indicates an incomplete write.
"""

from __future__ import annotations

import json
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer

from daybook.llm import tasks
from daybook.llm.arrays import lengths_to_offsets, buffers, split_at_offsets
from daybook.llm.chunks import ChunkEncoder
from daybook.llm.frames import shuffles_freed, stored, text_or_empty
from daybook.llm.rans import FrequencyTable
from daybook.sources import files
from daybook.sources.scratch import release

_FORMAT = "rans-blocks-2"
_BLOCK_SCHEMA = "shard int, offset long, n_tokens long, doc_ids array<long>, lengths array<long>, block binary"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


@dataclass(frozen=True)
class TextEncoder:
    """A text encoder built from a ``tokenizers`` JSON definition and an end-of-document token id.

    Set ``by_word`` if the tokenizer drops whitespace, pre-tokenises each run of letters as one
    word, and has no purely alphabetic added tokens. Each distinct word is then encoded only once,
    and plain words are passed directly to the model. This produces the same ids many times faster.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(
        cls, path: str | Path, end_id: int, by_word: bool = False
    ) -> TextEncoder:
        return cls(Path(path).read_text(encoding="utf-8"), end_id, by_word)

    def __reduce__(self):
        return type(self), (self.definition, self.end_id, self.by_word)

    @cached_property
    def id_count(self) -> int:
        return 1 + max(self.end_id, *self._tokenizer.get_vocab().values())

    @property
    def id_type(self) -> np.dtype:
        return np.dtype("<u2" if self.id_count <= 2**16 else "<u4")

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Return each text's token ids followed by ``end_id``, packed as ``id_type``."""
        if self.by_word:
            id_lists = self._chunks.encode(texts)
        else:
            id_lists = pa.array(map(self._ids, texts.to_pylist()), pa.list_(pa.int32()))
        lengths = pc.list_value_length(id_lists).to_numpy()
        ids = id_lists.flatten().to_numpy().astype(self.id_type)
        terminated = np.insert(ids, lengths_to_offsets(lengths)[1:], self.end_id)
        return split_at_offsets(
            terminated, lengths_to_offsets(lengths + 1) * terminated.itemsize
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _chunks(self) -> ChunkEncoder:
        tokenize = self._tokenizer.model.tokenize
        char_table = _CharNormalizationTable(self._tokenizer)

        def encode_chunk(chunk: str) -> list[int]:
            word = chunk.lstrip(" ")
            is_plain = word.isalpha() and unicodedata.is_normalized("NFC", word)
            if is_plain and " " not in (normalized := word.translate(char_table)):
                return [token.id for token in tokenize(normalized)]
            return self._ids(chunk)

        return ChunkEncoder(lambda chunks: map(encode_chunk, chunks))


class _CharNormalizationTable(dict):
    """Maps each letter to the form the tokenizer's model sees, or a space if it splits a word."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def __missing__(self, codepoint: int) -> str:
        doubled = 2 * chr(codepoint)
        normalizer = self._tokenizer.normalizer
        normalized = normalizer.normalize_str(doubled) if normalizer else doubled
        words = [
            word
            for word, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]
        return self.setdefault(
            codepoint, words[0][: len(words[0]) // 2] if len(words) == 1 else " "
        )


def write_tokens(
    docs: DataFrame, path: str, encoder: TextEncoder, block_tokens: int = 2**20
) -> None:
    """Tokenise all documents and write them to a new directory. Never overwrites existing output.

    Null or empty text encodes to just the end id. Documents are never split across blocks, so a
    block may exceed ``block_tokens``. Duplicate rows are kept. Rows with the same id are ordered by
    the hash of their tokens, and null ids sort last. Empty input produces a valid, empty stream.
    """
    spark = docs.sparkSession
    id_type = encoder.id_type
    if files.find_any_entry(spark, path):
        raise FileExistsError(path)
    tokens = _tokenise_documents(docs, encoder)
    table = FrequencyTable.of(_count_token_ids(tokens, encoder.id_count, id_type))
    table_bc = spark.sparkContext.broadcast(table)
    schema = tasks.parse_arrow_schema(_BLOCK_SCHEMA)

    def encode_shard(batches):
        offset = 0
        for batch in _rebatch_by_size(batches, block_tokens * id_type.itemsize):
            data, bounds = buffers(batch["ids"])
            ids = data.view(id_type)
            lengths = np.diff(bounds) // id_type.itemsize
            location = (batch["shard"][0].as_py(), offset, len(ids))
            row = (
                *location,
                batch["doc_id"].to_pylist(),
                lengths,
                table_bc.value.encode(ids),
            )
            yield tasks.to_record_batch([[value] for value in row], schema)
            offset += len(ids)

    # The serial number lets range partitioning spread even identical rows across shards.
    sort_keys = [asc_nulls_last("doc_id"), "digest", "serial"]
    ordered = tokens.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sharded = ordered.select("ids", "doc_id", spark_partition_id().alias("shard"))
    with shuffles_freed(spark):
        blocks = sharded.mapInArrow(encode_shard, _BLOCK_SCHEMA)
        blocks.write.parquet(f"{path}/blocks", compression="none")
    release(tokens)

    written_blocks = _read_blocks(spark, path)
    sizes = dict(written_blocks.groupBy("shard").sum("n_tokens").collect())
    starts = accumulate(
        (sizes.get(shard, 0) for shard in range(max(sizes, default=0))), initial=0
    )
    manifest = {
        "format": _FORMAT,
        "n_tokens": sum(sizes.values()),
        "end_id": encoder.end_id,
        "shard_starts": list(starts),
        "files": _hash_file_names(written_blocks),
        "frequencies": table.frequencies.tolist(),
    }
    files.write_note(spark, f"{path}/manifest.json", json.dumps(manifest))


def read_tokens(
    spark: SparkSession, path: str, token_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``.

    The ids are little-endian unsigned 32-bit integers. A corrupt block fails its task, and missing
    or unexpected block files raise ``FileNotFoundError``.

    If ``token_range`` is given as a half-open range of stream offsets, only the documents that
    overlap it are returned, each in full. Blocks outside the range are not decoded.
    """
    manifest = json.loads(files.read_text(spark, f"{path}/manifest.json") or "{}")
    if manifest.get("format") != _FORMAT:
        raise FileNotFoundError(f"{path} holds no finished token stream")
    blocks = _read_blocks(spark, path)
    if _hash_file_names(blocks) != manifest["files"]:
        raise FileNotFoundError(
            f"the files in {path}/blocks are not those that were written"
        )
    tasks.ship_package(spark)
    table = FrequencyTable(np.array(manifest["frequencies"], np.int64))
    metadata_bc = spark.sparkContext.broadcast((table, manifest["shard_starts"]))
    schema = tasks.parse_arrow_schema(_DOCUMENT_SCHEMA)

    def decode(batches):
        frequencies, shard_starts = metadata_bc.value
        for batch in batches:
            for row_index in range(len(batch)):
                (row,) = batch.slice(row_index, 1).to_pylist()
                bounds = lengths_to_offsets(row["lengths"])
                starts = shard_starts[row["shard"]] + row["offset"] + bounds[:-1]
                ids = split_at_offsets(frequencies.decode(row["block"]), 4 * bounds)
                yield tasks.to_record_batch(
                    [row["doc_ids"], starts, row["lengths"], ids], schema
                )

    if token_range is None:
        return blocks.mapInArrow(decode, _DOCUMENT_SCHEMA)
    begin, end = map(lit, token_range)
    overlaps = greatest("start", begin) < least(col("start") + col("n_tokens"), end)
    blocks_in_range = blocks.filter(
        _overlaps_token_range(manifest["shard_starts"], *token_range)
    )
    return blocks_in_range.mapInArrow(decode, _DOCUMENT_SCHEMA).filter(overlaps)


def _overlaps_token_range(shard_starts: list[int], begin: int, end: int) -> Column:
    """Match blocks that overlap ``[begin, end)``. Parquet statistics prune the other shards."""
    first, last = (
        max(bisect_right(shard_starts, pos) - 1, 0) for pos in (begin, end - 1)
    )
    shard, offset = col("shard"), col("offset")
    return (
        shard.between(first, last)
        & ((shard > first) | (offset + col("n_tokens") > begin - shard_starts[first]))
        & ((shard < last) | (offset < end - shard_starts[last]))
    )


def _hash_file_names(blocks: DataFrame) -> str:
    """Hash the files' base names, so that copying the directory does not change the result."""
    names = sorted(uri.rpartition("/")[2] for uri in blocks.inputFiles())
    return sha256("/".join(names).encode()).hexdigest()


def _tokenise_documents(docs: DataFrame, encoder: TextEncoder) -> DataFrame:
    spark = docs.sparkSession
    encoder_bc = spark.sparkContext.broadcast(encoder)
    encoded = tasks.map_rows(
        spark,
        lambda texts: [encoder_bc.value.encode(texts)],
        "ids binary",
        text_or_empty(),
        slice_bytes=2**22,
    )
    tokens = docs.select(col("doc_id").cast("long"), encoded["ids"].alias("ids"))
    tiebreakers = {"digest": xxhash64("ids"), "serial": monotonically_increasing_id()}
    return stored(tokens.withColumns(tiebreakers))


def _count_token_ids(tokens: DataFrame, id_count: int, id_type: np.dtype) -> np.ndarray:
    def count_partition(batches):
        histogram = np.zeros(id_count, np.int64)
        for batch in batches:
            for (ids,) in tasks.iter_slices(batch.columns):
                histogram += np.bincount(
                    buffers(ids)[0].view(id_type), minlength=id_count
                )
        yield pa.record_batch(
            {"id": np.flatnonzero(histogram), "uses": histogram[histogram > 0]}
        )

    partial_counts = tokens.select("ids").mapInArrow(
        count_partition, "id long, uses long"
    )
    ids, totals = partial_counts.groupBy("id").sum("uses").toArrow().columns
    counts = np.zeros(id_count, np.int64)
    counts[ids.to_numpy()] = totals.to_numpy()
    return counts


def _rebatch_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into the largest batches whose first column fits in ``max_bytes``."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        pending = None
        for columns in tasks.iter_slices(rows.columns, max_bytes):
            if pending is not None:
                yield pending
            pending = pa.record_batch(columns, schema=rows.schema)
    if pending is not None:
        yield pending


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks")
