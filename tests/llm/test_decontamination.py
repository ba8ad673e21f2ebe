from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from daybook.llm import decontamination, queries
from daybook.llm.frames import stored
from daybook.llm.words import Words
from tests.helpers import to_multiset, create_df, rows
from tests.llm.corpora import (
    BENCHMARK,
    EDGE_CASE_ROWS,
    documents,
    preserves_internal_name_columns,
    get_executed_plan,
    generate_text,
    run_expected_sql,
    with_internal_name_columns,
)


def benchmark(spark, *texts):
    return create_df(spark, "item_id long, text string", enumerate(texts))


def test_query_matches_reference_sql_without_shuffle(spark, corpus):
    result_df = queries.benchmark_decontamination(spark, corpus)

    assert to_multiset(result_df) == to_multiset(
        run_expected_sql(corpus, "benchmark_decontamination")
    )
    assert "Exchange" not in get_executed_plan(result_df)


def test_removes_contaminated_spans_or_documents(spark):
    records = list(
        enumerate(["Né: Red, FOX! then red-fox", "red foxes", None, "red", "fox"], 1)
    )
    docs_df = with_internal_name_columns(documents(spark, records))
    benchmark_df = benchmark(spark, "red fox")
    result_df = decontamination.find_contamination(docs_df, benchmark_df)
    clean_df = decontamination.drop_contaminated(docs_df, benchmark_df)

    assert to_multiset(result_df, "doc_id", "clean_text") == to_multiset(
        [(1, "Né: ! then "), *records[1:]]
    )
    assert to_multiset(clean_df, "doc_id", "text") == to_multiset(records[1:])
    assert (
        preserves_internal_name_columns(result_df)
        and clean_df.columns == docs_df.columns
    )
    assert decontamination.drop_contaminated(docs_df, benchmark(spark)).count() == 5


def test_large_benchmark_is_broadcast_in_chunks(spark):
    texts = [generate_text(seed, 14) for seed in range(4)]
    docs_df = documents(
        spark, [(1, " ".join(texts)), (2, f"{texts[3]} - x - {texts[0]}"), (3, "x")]
    )
    benchmark_df = benchmark(spark, *texts)
    unchunked_df = decontamination.find_contamination(docs_df, benchmark_df)
    chunked_df = decontamination.find_contamination(
        docs_df, benchmark_df, broadcast_bytes=220
    )

    assert rows(chunked_df.orderBy("doc_id")) == rows(unchunked_df.orderBy("doc_id"))
    with pytest.raises(ValueError, match="broadcast_bytes"):
        decontamination.find_contamination(docs_df, benchmark_df, broadcast_bytes=20)


def test_chunking_materializes_only_matches_and_preserves_edge_case_results(
    spark, monkeypatch
):
    docs_df = with_internal_name_columns(
        documents(spark, [*EDGE_CASE_ROWS, *[(None, "a quagga")] * 2])
    )
    benchmark_df = create_df(spark, "item_id long, text string", BENCHMARK)
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(stored(df))
        return materialized_dfs[-1]

    def collect_results(**options) -> list[str]:
        result_df = decontamination.find_contamination(docs_df, benchmark_df, **options)
        return sorted(map(repr, rows(result_df)))

    monkeypatch.setattr(decontamination, "stored", materialize_spy)

    assert collect_results(broadcast_bytes=200) == collect_results()
    assert materialized_dfs and all(
        "text" not in df.columns and df.count() <= 3 for df in materialized_dfs
    )


def test_matches_are_verified_when_all_hashes_collide(monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", property(lambda words: np.zeros(len(words), np.uint64))
    )
    index = decontamination.BenchmarkWindowIndex(
        pa.array(["p", "q"]), pa.array(["a b", "c d"]), 10
    )

    ((starts, _, _, items),) = index.occurrences(Words(pa.array(["b a x c d"])))

    assert (starts.tolist(), items.tolist()) == ([3], [1])
