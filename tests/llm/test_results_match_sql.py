import duckdb
import pytest

from lapsewatch.llm import queries, queries_sql


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES_SQL),
        (queries.unrepeated_passages, queries_sql.UNREPEATED_PASSAGES_SQL),
    ],
    ids=["archived_pages", "unrepeated_passages"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, sql):
    connection = duckdb.connect()
    for name in ("documents", "pages"):
        source = f"read_parquet('{sample_dir}/{name}.parquet')"
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM {source}")
    expected = sorted(connection.execute(sql).fetchall())
    assert sorted(map(tuple, job(spark, sample_dir).collect())) == expected
