import re

import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, with_clashing_columns

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def write_tables(spark, data_dir, docs, benchmark=(), labels=()):
    tables = {
        "documents": with_clashing_columns(spark.createDataFrame(docs, SCHEMA)),
        "benchmark": spark.createDataFrame(benchmark, "item_id bigint, text string"),
        "labels": spark.createDataFrame(labels, "doc_id bigint, quality int"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return tables["documents"]


def test_each_stage_applies_and_preserves_clean_documents(spark, tmp_path):
    clean = {doc_id: random_text(doc_id, 150) for doc_id in range(100, 140)}
    low_quality = {
        doc_id: random_text(doc_id, 150).replace(" ", " ### ")
        for doc_id in range(200, 220)
    }
    duplicates = {300: clean[100], 301: clean[101].replace(" ", "  ")}
    benchmark_text = random_text(0, 30)
    texts = {**dict(enumerate(EDGE_CASE_TEXTS)), **clean, **low_quality, **duplicates}
    texts[400] = f"{random_text(1, 120)} {benchmark_text}"
    rows = [
        (doc_id, text, None, [None, "a"][doc_id % 2], None)
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id in clean)) for doc_id in [*clean, *low_quality][::2]]
    docs = write_tables(
        spark, tmp_path, rows + rows[10:12], [(1, benchmark_text), (2, None)], labels
    )

    ids_by_stage, columns = [], docs.columns
    for name, apply_stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        apply_stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        ids_by_stage.append(
            sorted(row.doc_id for row in docs.select("doc_id").collect())
        )
    assert ids_by_stage[0] == sorted([*clean, 102, 103, *duplicates, 400])
    assert ids_by_stage[1] == [*clean, 400]
    assert ids_by_stage[2] == [*clean]
    assert ids_by_stage[3] == ids_by_stage[4] == sorted([*clean, *range(101, 140, 2)])


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    "apply_stage", [corpus_pipeline.keep_one_copy, corpus_pipeline.mix]
)
def test_texts_are_shuffled_once_when_joined_to_stage_decisions(
    spark, capsys, apply_stage
):
    apply_stage(
        spark, spark.createDataFrame([(1, "a b", "en", "web", 3)], SCHEMA), ""
    ).explain()
    plan = capsys.readouterr().out
    assert (
        len(re.findall(r"Exchange hashpartitioning\((cast\(doc#|doc#\d+, \d+\))", plan))
        == 2
    )


def test_handles_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result.count() == 0
    )
