from __future__ import annotations

from weakref import WeakSet

import pytest

import corpus_pipeline
from daybook.llm import queries, stages, tasks
from daybook.llm.frames import stored
from tests.helpers import to_multiset, rows
from tests.llm.corpora import (
    BENCHMARK,
    documents,
    replace_random_words,
    preserves_internal_name_columns,
    generate_text,
    with_internal_name_columns,
    write_corpus,
)

RESULT_COLUMNS = (
    "score",
    "rejected",
    "kept",
    "kept_text",
    "n_dropped",
    "n_hit",
    "token_ids",
)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean_records = [(doc_id, generate_text(doc_id, 120)) for doc_id in range(1, 41)]
    footer = generate_text("footer", 9)
    dirty_records = [
        (
            0,
            f"{'Съешь же ещё этих мягких французских булок да выпей чаю ' * 9}\n{footer}",
        ),
        (50, f"{generate_text(50, 60)}\n{footer}"),
        (51, f"{generate_text(51, 60)}\n{footer}"),
        (52, replace_random_words(clean_records[3][1], 52, 1)),
        (53, f"{generate_text(53, 60)} {BENCHMARK[0][1]}"),
        (54, None),
    ]
    corpus_dir = write_corpus(tmp_path, dirty_records + clean_records, BENCHMARK)
    codec = queries.load_byte_codec()

    result_df = corpus_pipeline.run(spark, corpus_dir)

    expected = [*clean_records, dirty_records[1], (51, generate_text(51, 60))]
    assert dict(rows(result_df, "doc_id", "token_ids")) == {
        doc_id: codec.encode_text(text) for doc_id, text in expected
    }
    assert to_multiset(result_df, "intact") == to_multiset([(True,)] * len(expected))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_column_name_collisions(
    spark, corpora, name, stage
):
    docs_df = with_internal_name_columns(
        queries.read_table(spark, corpora["odd"]), *RESULT_COLUMNS
    )
    result_df = stored(stage(spark, docs_df, corpora["odd"]))

    if stage is corpus_pipeline.tokenise:
        assert to_multiset(result_df.filter("intact"), "doc_id") == to_multiset(
            docs_df, "doc_id"
        )
    else:
        assert result_df.dtypes == docs_df.dtypes and preserves_internal_name_columns(
            result_df, *RESULT_COLUMNS
        )
        assert to_multiset(result_df, "doc_id", "lang") <= to_multiset(
            docs_df, "doc_id", "lang"
        )
        assert result_df.filter("n_chars != length(text)").isEmpty(), name


def test_empty_corpus_returns_no_rows(spark, corpora):
    assert corpus_pipeline.run(spark, corpora["empty"]).isEmpty()


def test_near_duplicate_detection_uses_five_word_shingles(spark):
    def make_text(prefix: str, num_words: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(num_words))

    # The second pair shares 80 of 100 four-word shingles, but only 79 of 99 five-word shingles.
    records = [
        (1, make_text("a", 104)),
        (2, make_text("a", 84)),
        (3, make_text("b", 103)),
        (4, make_text("b", 83)),
    ]
    deduplicated_df = corpus_pipeline.keep_one_of_near_duplicates(
        spark, documents(spark, records), ""
    )

    assert to_multiset(deduplicated_df, "doc_id") == to_multiset([(1,), (3,), (4,)])


def test_run_cleans_up_all_but_final_output_and_shipped_code(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "daybook.sources.scratch._shared_root", lambda spark: str(tmp_path)
    )
    monkeypatch.setattr(tasks, "_supplied", WeakSet())
    line = generate_text("line", 9)
    pipeline_stages = [("lines", corpus_pipeline.remove_repeated_lines)] * 2

    result_df = stages.run_stages(
        documents(spark, [(1, line), (2, line)]), pipeline_stages, ""
    )

    assert to_multiset(result_df) == to_multiset([(1, line), (2, "")])
    assert sorted(path.name.split("-")[1] for path in tmp_path.iterdir()) == [
        "code",
        "step",
    ]


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    corpus_dir = write_corpus(tmp_path, [(1, "a"), (2, "b"), (3, "c")], [])
    work_dir = tmp_path / "work"
    calls, condition = [], "assert_true(doc_id < 3) IS NULL"

    def first_stage(spark, docs_df, corpus_dir):
        calls.append("first")
        return docs_df.filter("doc_id > 1")

    def second_stage(spark, docs_df, corpus_dir):
        calls.append("second")
        return docs_df.filter(condition)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(Exception, match="is not true"):
        corpus_pipeline.resume(spark, corpus_dir, str(work_dir))
    condition = "doc_id < 3"
    for _ in range(2):
        assert rows(
            corpus_pipeline.resume(spark, corpus_dir, str(work_dir)), "doc_id"
        ) == [(2,)]
    assert calls == ["first", "second", "second"]

    write_corpus(tmp_path, [(4, "another corpus")], [])
    with pytest.raises(ValueError, match="other inputs"):
        corpus_pipeline.resume(spark, corpus_dir, str(work_dir))
