from __future__ import annotations

import shutil
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from tokenizers import Tokenizer

from daybook.llm import queries, token_files
from daybook.llm.rans import CorruptBlockError, FrequencyTable
from tests.helpers import to_multiset, rows
from tests.llm.corpora import (
    documents,
    generate_text,
    read_rows,
    with_internal_name_columns,
)
from tests.llm.strategies import edge_case_texts


@pytest.fixture(scope="module")
def encoder():
    return queries.load_word_encoder()


@pytest.fixture(scope="module")
def library(encoder):
    tokenizer = Tokenizer.from_str(encoder.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module")
def sharded(spark, tmp_path_factory, encoder):
    """Write a token stream with several multi-block shards and return its path."""
    session = spark.newSession()
    path = tmp_path_factory.mktemp("sharded") / "stream"
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs_df = documents(
        session, [(doc_id, generate_text(doc_id, 30)) for doc_id in range(120)]
    )
    token_files.write_tokens(docs_df, str(path), encoder, block_tokens=300)
    return path


def skewed_ids(count: int) -> np.ndarray:
    return np.random.default_rng(count).zipf(1.3, count) % 50_000


def build_frequency_table(ids: np.ndarray) -> FrequencyTable:
    return FrequencyTable.of(np.bincount(ids, minlength=1))


def test_round_trip_matches_reference_tokenizer_in_doc_id_order(spark, corpus, library):
    actual = sorted(
        rows(queries.token_stream_round_trip(spark, corpus)), key=lambda row: row[1]
    )
    encoded = [
        (doc_id, library(text)) for doc_id, text in read_rows(corpus, "doc_id", "text")
    ]

    assert to_multiset(
        (doc_id, size, crc) for doc_id, _, size, crc in actual
    ) == to_multiset(
        (doc_id, len(ids), zlib.crc32(np.array(ids, "<u4"))) for doc_id, ids in encoded
    )
    assert [row[1] for row in actual] == np.cumsum([0] + [row[2] for row in actual])[
        :-1
    ].tolist()
    assert actual == sorted(actual, key=lambda row: (row[0] is None, row[0] or 0))


def test_writes_ordered_blocks_and_never_overwrites(spark, tmp_path, encoder, library):
    records = [(doc_id, generate_text(doc_id, 30)) for doc_id in range(200)]
    docs_df = with_internal_name_columns(documents(spark, records))
    path = tmp_path / "stream"
    token_files.write_tokens(
        docs_df, str(path), replace(encoder, by_word=False), block_tokens=500
    )
    blocks = pq.read_table(sorted(map(str, path.glob("blocks/*.parquet")))).to_pylist()
    token_rows = rows(token_files.read_tokens(spark, str(path)).orderBy("start"), "ids")

    assert [doc_id for block in blocks for doc_id in block["doc_ids"]] == list(
        range(200)
    )
    assert max(block["n_tokens"] for block in blocks) <= 500
    assert [np.frombuffer(ids, "<u4").tolist() for (ids,) in token_rows] == [
        library(text) for _, text in records
    ]
    with pytest.raises(FileExistsError):
        token_files.write_tokens(docs_df, str(path), encoder)
    with pytest.raises(FileNotFoundError):
        token_files.read_tokens(spark, str(tmp_path))


def test_copied_stream_is_readable_unless_files_are_missing_or_extra(
    spark, tmp_path, sharded
):
    shard = sorted(sharded.glob("blocks/*.parquet"))[1]
    intact_dir, extra_file_dir = (
        shutil.copytree(sharded, tmp_path / name) for name in ("whole", "grown")
    )
    shutil.copy(shard, extra_file_dir / "blocks" / "stray.parquet")
    missing_file_dir = shutil.copytree(
        sharded, tmp_path / "short", ignore=shutil.ignore_patterns(shard.name)
    )

    assert token_files.read_tokens(spark, str(intact_dir)).count() == 120
    for invalid_dir in (extra_file_dir, missing_file_dir):
        with pytest.raises(FileNotFoundError, match="not those that were written"):
            token_files.read_tokens(spark, str(invalid_dir))


def test_token_range_read_returns_exactly_the_overlapping_documents(spark, sharded):
    all_rows = sorted(rows(token_files.read_tokens(spark, str(sharded))))
    total = sum(size for _, _, size, _ in all_rows)
    boundary = sum(
        pq.read_table(min(sharded.glob("blocks/*.parquet")))["n_tokens"].to_pylist()
    )
    boundary_ranges = [
        (boundary - 1, boundary),
        (boundary, boundary + 1),
        (boundary - 400, 3 * boundary),
    ]

    for start, end in (
        *boundary_ranges,
        (-5, 1),
        (7, 7),
        (total - 1, 2**40),
        (total, total + 1),
    ):
        expected = [
            row for row in all_rows if max(row[1], start) < min(row[1] + row[2], end)
        ]
        assert (
            sorted(rows(token_files.read_tokens(spark, str(sharded), (start, end))))
            == expected
        )


@settings(max_examples=300, deadline=None)
@given(texts=edge_case_texts)
def test_per_word_encoding_matches_full_text_encoding(encoder, library, texts):
    packed = encoder.encode(pa.array(texts, pa.string())).to_pylist()

    assert [np.frombuffer(ids, "<u2").tolist() for ids in packed] == list(
        map(library, texts)
    )


@pytest.mark.parametrize("count", [0, 1, 2, 255, 256, 257, 70_001])
def test_blocks_of_any_size_round_trip(count):
    for ids in (skewed_ids(count), np.full(count, 7)):
        table = build_frequency_table(ids)
        assert np.array_equal(table.decode(table.encode(ids)), ids)


def test_block_size_is_near_entropy_and_segments_decode_independently():
    ids = skewed_ids(1_000_000)
    table = build_frequency_table(ids)
    counts = np.unique(ids, return_counts=True)[1]
    block = table.encode(ids)

    assert 8 * len(block) < 1.05 * -(counts * np.log2(counts / len(ids))).sum()
    assert np.array_equal(
        np.concatenate([table.decode(block, segment) for segment in range(4)]), ids
    )


def test_rejects_corrupt_blocks_mismatched_table_and_unknown_ids():
    ids = skewed_ids(300)
    table = build_frequency_table(ids)
    block = table.encode(ids)
    # Deliberately corrupt the block: flip a bit in each byte in turn, then also test truncation.
    corrupt_blocks = [
        block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :] for i in range(len(block))
    ]

    for corrupt_block in (*corrupt_blocks, block[:-4], b""):
        with pytest.raises(CorruptBlockError):
            table.decode(corrupt_block)
    with pytest.raises(CorruptBlockError):
        build_frequency_table(ids + 1).decode(block)
    with pytest.raises(ValueError, match="no slot"):
        table.encode(np.array([0]))
