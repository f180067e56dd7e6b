import os
import random
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lapsewatch.llm import queries, token_encoder
from lapsewatch.llm.token_encoder import TokenEncoder
from lapsewatch.llm.token_store import (
    read_document,
    read_token_store,
    write_token_store,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    read_sample_table,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def tokenizer_path():
    return f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"


def reference_token_ids(path, texts):
    texts = [text or "" for text in texts]
    return [
        e.ids
        for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    ]


@pytest.mark.parametrize("file_name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_encoding_matches_full_text_encoding(file_name, monkeypatch):
    monkeypatch.setattr(token_encoder, "_SLICE_BYTES", 5000)
    monkeypatch.setattr(token_encoder, "_MAX_REMEMBERED_BYTES", 20_000)
    rng = random.Random(0)
    parts = [
        *"   \n\t\u00a0\u2003\u3000\x85\x1c\x7f'.7aéßя語😀",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3000)
    ] + EDGE_CASE_TEXTS
    path = f"{os.environ['TOKENIZER_DIR']}/{file_name}"
    encoder = TokenEncoder(Path(path).read_text(encoding="utf-8"))
    assert encoder.by_pieces == file_name.startswith("byte")
    assert [
        ids.tolist() for ids in encoder.encode(pa.array(texts))
    ] == reference_token_ids(path, texts)


def test_job_round_trips_tokenizer_output(spark, sample_dir, tokenizer_path, tmp_path):
    docs = sorted(
        (doc["doc_id"], doc["text"])
        for doc in read_sample_table(sample_dir, "documents")
    )
    token_ids = [
        np.array(ids + [0], "<u4")
        for ids in reference_token_ids(tokenizer_path, [text for _, text in docs])
    ]
    starts = accumulate(map(len, token_ids), initial=0)
    expected = [
        (doc[0], start, len(ids), zlib.crc32(ids))
        for doc, start, ids in zip(docs, starts, token_ids)
    ]
    stored = queries.stored_tokens(spark, sample_dir, str(tmp_path))
    assert sorted(map(tuple, stored.collect())) == expected

    size_without_dictionary = sum(
        len(zstandard.compress(ids.astype("<u2").tobytes())) for ids in token_ids
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("shards/*.ids"))
        < 0.9 * size_without_dictionary
    )
    assert (
        read_document(spark, str(tmp_path), docs[700][0]).tolist()
        == token_ids[700].tolist()
    )


def test_edge_case_rows_round_trip_with_32_bit_token_ids(
    spark, tokenizer_path, tmp_path
):
    rows = [
        (-(2**63), "least"),
        *enumerate(EDGE_CASE_TEXTS),
        (9, "twice"),
        (9, "twice"),
    ]
    rows += [(2**63 - 1, random_text(1, 50_000)), (None, "without an id")]
    store_uri = f"file:{tmp_path}/with space"
    docs = with_clashing_columns(make_documents_df(spark, reversed(rows)))
    write_token_store(docs, store_uri, tokenizer_path, end_id=70_000, shard_docs=2)
    stored = read_token_store(spark, store_uri).orderBy("start").collect()
    token_ids = [
        ids + [70_000]
        for ids in reference_token_ids(tokenizer_path, [text for _, text in rows])
    ]
    assert [row.doc_id for row in stored] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in stored] == token_ids
    assert [row.start for row in stored] == list(
        accumulate(map(len, token_ids[:-1]), initial=0)
    )
    with pytest.raises(KeyError):
        read_document(spark, store_uri, 8)
    with pytest.raises(FileExistsError):
        write_token_store(docs, store_uri, tokenizer_path, end_id=0)


def test_spreads_duplicate_rows_hot_keys_and_null_ids_across_shards(
    spark, tokenizer_path, tmp_path
):
    docs = spark.range(0, 1800, 1, 12).selectExpr(
        "CASE id % 3 WHEN 0 THEN 5 WHEN 1 THEN 7 END AS doc_id",
        "IF(id % 3 = 0, 'the same', string(id)) AS text",
    )
    write_token_store(docs, str(tmp_path), tokenizer_path, end_id=0, shard_docs=150)
    stored = read_token_store(spark, str(tmp_path)).selectExpr(
        "*", "spark_partition_id() shard"
    )
    stored = sorted(stored.collect(), key=lambda row: row.start)
    assert max(Counter(row.shard for row in stored).values()) <= 300

    ordered_docs = docs.orderBy(
        F.asc_nulls_last("doc_id"), F.xxhash64("text")
    ).collect()
    token_ids = [
        ids + [0]
        for ids in reference_token_ids(
            tokenizer_path, [row.text for row in ordered_docs]
        )
    ]
    assert [row.doc_id for row in stored] == [row.doc_id for row in ordered_docs]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in stored] == token_ids
    assert read_document(spark, str(tmp_path), 7).tolist() == token_ids[600]


def test_rejects_mismatched_compression_dictionary(spark, tokenizer_path, tmp_path):
    write_token_store(
        make_documents_df(spark, [(1, "a b")]), str(tmp_path), tokenizer_path, end_id=0
    )
    (tmp_path / "dictionary.zdict").write_bytes(b"damaged on purpose")
    with pytest.raises(ValueError, match="dictionary"):
        read_document(spark, str(tmp_path), 1)


def test_handles_empty_input(spark):
    assert (
        queries.write_and_verify_token_store(make_documents_df(spark, [])).count() == 0
    )
