"""Tests comparing the exactly computed corpus query columns with reference SQL, on sample and edge-case texts."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barflow.llm import queries, queries_sql
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS

SQL_BY_QUERY = {
    queries.ngram_jaccard_components: queries_sql.NGRAM_JACCARD_COMPONENTS,
    queries.quality_rule_verdicts: queries_sql.BASIC_TEXT_COUNTS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, sample_dir, tmp_path, query):
    texts = [
        *pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist(),
        *EDGE_CASE_TEXTS * 2,
    ]
    documents = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(documents, tmp_path / "documents.parquet")
    with duckdb.connect() as connection:
        expected = (
            connection.register("documents", documents)
            .sql(SQL_BY_QUERY[query])
            .to_arrow_table()
        )
    actual = query(spark, str(tmp_path)).select(expected.column_names).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual.cast(expected.schema), expected)
