"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from daybook.llm.sql import load_expected_sql
from tests.helpers import create_df

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "nu", "ta", "ki", "ol"),
    "bb": ("sch", "ver", "ung", "ür", "ge", "eit", "ß"),
    "cc": ("eau", "qu", "é", "oi", "ment", "ç", "aux"),
}

# Intermediate column names used by the operators, for testing collisions with input columns.
INTERNAL_COLUMN_NAMES = (
    "doc",
    "row",
    "ROW_",
    "results",
    "findings",
    "finding",
    "found",
    "fresh",
    "digest",
    "winner",
    "place",
    "prediction",
    "features",
    "grams",
    "chances",
    "label",
    "whole",
    "wanted",
    "_salt",
    "span",
    "bucket",
    "count",
    "prefix",
    "serial",
    "a.b",
)


def generate_text(
    seed: object, num_words: int, lang: str = "aa", words_per_line: int = 12
) -> str:
    """Generate deterministic text in a synthetic language."""
    rng = random.Random(f"{seed} {lang}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + words_per_line])
        for i in range(0, num_words, words_per_line)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with unique tokens."""
    words = text.split()
    for i in random.Random(seed).sample(range(len(words)), num_edits):
        words[i] = f"x{seed}x{i}"
    return " ".join(words)


PASSAGE = generate_text("passage", 70)
BENCHMARK = [
    (10, generate_text("item", 25)),
    (9, generate_text("item", 25).upper()),
    (9, "Zebra, crossing!"),
    (None, "quagga"),
    (3, None),
    (4, " ?! "),
    (10, generate_text("item", 25)),
]
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "\n\n"),
    (-5, f"{generate_text(5, 30)}\n{PASSAGE}"),
    (6, f"{PASSAGE}\n{generate_text(6, 30)}\n{PASSAGE}\n"),
    (6, f"{PASSAGE}\n{generate_text(6, 30)}\n{PASSAGE}\n"),
    (7, generate_text(7, 80)),
    (7, generate_text(8, 80)),
    (8, generate_text(8, 80).upper()),
    (9, generate_text(7, 80).replace(" ", " \t").replace("\n", "\r\n")),
    (None, PASSAGE),
    (None, generate_text("unnamed", 60)),
    (None, None),
    (10, "ÉCOLE du soir\u00a0\u2028 😀 \x00 İstanbul\n  Ten  chars \nnine char"),
    (11, "école DU SOIR\u00a0\u2028 😀 \x00 İstanbul\nten  CHARS\nnine char"),
    (12, "one two"),
    (13, "ONE  two"),
    (14, generate_text("long", 40_000)),
    (15, replace_random_words(generate_text("long", 40_000), 15, 300)),
    (16, "z" * 1_200_000),
    (17, "la " * 300),
    (18, "la " * 120 + "di " + "la " * 49),
    (
        19,
        f"a zebra\n(crossing) and a QUAGGA saw {generate_text('item', 25)[:90]} zebra",
    ),
    (2**62, replace_random_words(generate_text(7, 80), 1, 1)),
]


def documents(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    return create_df(spark, "doc_id long, text string", records).repartition(3)


def with_internal_name_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add a literal column for each internal or extra name, with that name as its value."""
    return df.select(
        "*", *(lit(name).alias(name) for name in (*INTERNAL_COLUMN_NAMES, *extra_names))
    )


def preserves_internal_name_columns(df: DataFrame, *extra_names: str) -> bool:
    table = df.toArrow()
    return all(
        table[name].unique().to_pylist() == [name]
        for name in (*INTERNAL_COLUMN_NAMES, *extra_names)
    )


def write_corpus(corpus_dir: Path, records: list[tuple], benchmark: list[tuple]) -> str:
    """Write the corpus tables. Every seventh document has a null language, source and length."""

    def write_table(
        name: str, table_rows: Iterable[tuple], **types: pa.DataType
    ) -> None:
        row_dicts = [dict(zip(types, row)) for row in table_rows]
        pq.write_table(
            pa.Table.from_pylist(row_dicts, pa.schema(types)),
            corpus_dir / f"{name}.parquet",
        )

    int_type, str_type = pa.int64(), pa.string()
    doc_rows = [
        (*row, "aa", "web", len(row[1] or "")) if i % 7 else row
        for i, row in enumerate(records)
    ]
    write_table(
        "documents",
        doc_rows,
        doc_id=int_type,
        text=str_type,
        lang=str_type,
        source=str_type,
        n_chars=int_type,
    )
    write_table("benchmark", benchmark, item_id=int_type, text=str_type)
    write_table(
        "pages",
        [(doc_id, text and text[:50]) for doc_id, text in records],
        page_id=int_type,
        url=str_type,
    )
    return str(corpus_dir)


def run_expected_sql(corpus_dir: str, query_name: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB and return the expected result."""
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{corpus_dir}/{table}.parquet'")
        return conn.sql(load_expected_sql(query_name)).to_arrow_table()


def read_rows(corpus_dir: str, *columns: str, table: str = "documents") -> list[tuple]:
    records = pq.read_table(
        f"{corpus_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in records]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
