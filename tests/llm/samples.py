"""Small test corpora. All texts here are synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.scaling.sizing import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Two words",
    "…!? 123",
    "é" * 300,
    "ab " * 400,
    "\0 nul\xa0🙂 ΟΔΟΣ İ",
]


def generate_random_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghé"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(n_words)
    )


def generate_overlapping_texts(seed: int, n_docs: int = 120) -> dict[int, str | None]:
    """Generate texts from random words, earlier excerpts and repeated phrases, plus edge cases, keyed by random ids."""
    rng = random.Random(seed)
    shared_text = generate_random_text(rng, 25)
    texts = [generate_random_text(rng, 80)]
    for _ in range(n_docs):
        source_words = rng.choice(texts).split(" ")
        start = rng.randrange(len(source_words))
        fragments = [
            generate_random_text(rng, 15),
            " ".join(source_words[start : start + 30]),
            shared_text,
            " ".join([generate_random_text(rng, 2, "ab")] * 12),
        ]
        text = rng.choice(" \n\t").join(rng.choices(fragments, k=rng.randint(1, 5)))
        texts.append(text if rng.random() < 0.9 else rng.choice(texts))
    texts += EDGE_CASE_TEXTS * 2
    return dict(
        zip(rng.sample(range(-(1 << 40), 1 << 40), len(texts)), texts, strict=True)
    )


def create_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    return create_small_df(spark, rows, schema).coalesce(2)


def with_clashing_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns that collide with the operators' internal columns, one with a dot in its name, and ``extra_columns``."""
    internal_columns = (
        "start",
        "anchor",
        "count",
        "node",
        "cell",
        "row",
        "bounds",
        "a.b",
    )
    return docs.withColumns(
        {name: F.lit("mine") for name in (*internal_columns, *extra_columns)}
    )


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    rows = collect_records(df)
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row["doc_id"]: row for row in rows}


def read_column_by_id(
    data_dir: str, table: str, column: str, id_column: str = "doc_id"
) -> dict:
    return dict(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=[id_column, column])
            .to_pydict()
            .values()
        )
    )
