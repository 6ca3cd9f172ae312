"""Check that queries with a SQL equivalent match its results, including on missing texts."""

import duckdb
import pytest

from ratingflow.llm import queries, queries_sql
from ratingflow.llm.__main__ import main
from tests.comparing import assert_same_rows

EXPECTED_SQL = {
    queries.nearest_embeddings: queries_sql.NEAREST_EMBEDDINGS,
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
    queries.repeated_passage_removal: queries_sql.REPEATED_PASSAGE_REMOVAL,
    queries.repeated_byte_removal: queries_sql.REPEATED_BYTE_REMOVAL,
}
# SQL expressions that inject missing values into each table.
MISSING_VALUE_EXPRS = {
    "documents": "CASE doc_id WHEN 3 THEN NULL WHEN 4 THEN '' ELSE text END AS text",
    "benchmark": "CASE item_id WHEN 3 THEN NULL WHEN 4 THEN 'of THE' ELSE text END AS text",
    "embeddings": "CASE WHEN vec_id <> 50 THEN embedding END AS embedding",
}


@pytest.mark.parametrize("query", EXPECTED_SQL)
def test_cli_query_output_matches_sql(spark, small_data, tmp_path, query):
    conn = duckdb.connect()
    for table, replace_expr in MISSING_VALUE_EXPRS.items():
        conn.execute(
            f"CREATE TABLE {table} AS SELECT * REPLACE ({replace_expr}) FROM '{small_data}/{table}.parquet'"
        )
        conn.execute(f"COPY {table} TO '{tmp_path}/{table}.parquet'")
    main([query.__name__, str(tmp_path), str(tmp_path / "result")])
    result_df = spark.read.parquet(str(tmp_path / "result"))
    expected = conn.execute(EXPECTED_SQL[query])
    assert result_df.columns == [column[0] for column in expected.description]
    assert_same_rows(result_df, expected.fetchall())
