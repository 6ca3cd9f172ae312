"""Five-stage pipeline from raw documents to token ids. Each stage consumes the previous stage's full output.

Every stage takes a session, the documents and the data directory. All but the last preserve the input
schema. Each stage processes texts of any length without truncation, returns empty output for empty input, and
passes through extra columns regardless of their names or null values. Only the last stage overwrites columns
that share a name with its outputs. Usage: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.llm.bpe import BpeTokenizer
from ratingflow.llm.decontamination import find_contamination
from ratingflow.llm.language_id import LanguageModel, filter_by_language_score
from ratingflow.llm.queries import WORD_BPE_FILE, read_table, resolve_tokenizer_path
from ratingflow.llm.simhash import drop_near_duplicates
from ratingflow.llm.substring_dedup import remove_repeated_passages
from ratingflow.scaling.scratch import new_scratch_path, scratch_scope
from ratingflow.scaling.sizing import repartition_if_small
from ratingflow.session import build_session


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or whose top language probability is below 0.5.

    Null and empty texts are dropped. Documents without a ``lang`` are scored but excluded from training; if none
    is labeled, all with a letter are kept. Rows are scored independently, so duplicates and null ids are kept.
    """
    return _unpack_rows(
        filter_by_language_score(_packed(docs), LanguageModel.fit(docs), min_score=0.5)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash, keeping the first document of each connected component (Hamming distance <= 3).

    Texts without words, including nulls, form one component. Rows with a null id are dropped; for duplicate ids,
    the row whose text sorts last is used.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words found in an earlier document; drop documents that lose all their words.

    ``n_chars`` is updated to match. Null, empty and short texts are unchanged. Rows with a null id are dropped;
    for duplicate ids, the row whose text sorts last is used.
    """
    deduped = remove_repeated_passages(_packed(docs), window=50).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    if "n_chars" in docs.columns:
        new_length = F.when(
            F.col("n_removed") > 0,
            F.length("kept_text").cast(docs.schema["n_chars"].dataType),
        )
        deduped = deduped.withColumn(
            "row",
            F.col("row").withField("n_chars", F.coalesce(new_length, "row.n_chars")),
        )
    return _unpack_rows(deduped.withColumn("text", F.col("kept_text")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark by 5% or more.

    Null and empty texts are kept. Rows are checked independently, so duplicates and null ids are kept.
    """
    flagged = find_contamination(
        _packed(docs), read_table(spark, sf_dir, "benchmark"), window=13, min_share=0.05
    )
    return _unpack_rows(flagged.filter("NOT contaminated"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids``, token count and a SHA-256 digest for verifying the decoded text.

    Every row is encoded, including duplicates and rows with a null id. A null or empty text has no tokens.
    """
    tokenizer = BpeTokenizer(spark, resolve_tokenizer_path(WORD_BPE_FILE))
    encoded = repartition_if_small(docs).withColumn(
        "text", tokenizer.round_trip(F.col("text"))
    )
    token_ids = F.col("text")["token_ids"]
    digest = F.sha2(F.col("text")["decoded"], 256)
    columns = {
        "token_ids": token_ids,
        "n_tokens": F.size(token_ids).cast("bigint"),
        "decoded_sha256": digest,
    }
    return encoded.withColumns(columns).drop("text")


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents table, materializing each stage's output as Parquet for the next to read.

    Tables are named after their stage and written to ``output_dir``, or to scratch space deleted on application exit.
    """
    docs = read_table(spark, sf_dir, "documents")
    base_dir = output_dir or new_scratch_path(spark)
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs


def _packed(docs: DataFrame) -> DataFrame:
    """Pack everything but the text into a ``row`` struct so that operator outputs cannot overwrite input columns."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )


def _unpack_rows(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and encode documents."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="folder that gets one table per stage")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data_dir, arguments.output_dir)
