import duckdb
import pytest

from ledgersieve.llm import queries
from ledgersieve.llm.chat import format_conversations, audit_conversations
from tests.support import assert_same_rows

SQL_BY_QUERY = {
    queries.highest_inner_products: queries.HIGHEST_INNER_PRODUCTS_SQL,
    queries.near_duplicate_components: queries.NEAR_DUPLICATE_COMPONENTS_SQL,
}
NON_SQL_QUERIES = [
    queries.toxicity_scores,
    queries.source_mix,
    queries.nearest_neighbours,
    queries.document_languages,
    queries.packed_pieces,
    queries.pseudonymized_documents,
    queries.license_labels,
]


@pytest.fixture(scope="module")
def empty_corpus(table, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty corpus")
    for name in queries.SCHEMAS:
        table([], name).write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as conn:
        for name in queries.SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")
        assert_same_rows(
            query(spark, sample_dir), conn.sql(SQL_BY_QUERY[query]).fetchall()
        )


@pytest.mark.usefixtures("tokenizer_dir")
@pytest.mark.parametrize("query", [*SQL_BY_QUERY, *NON_SQL_QUERIES])
def test_empty_tables_return_no_rows(spark, empty_corpus, query):
    assert not query(spark, empty_corpus).collect()


def test_empty_conversations_table_returns_no_rows(table):
    assert not audit_conversations(
        format_conversations(table([], "conversations"))
    ).collect()
