"""Store web pages in WARC archives, deduplicating payloads that reach a minimum size.

An archive folder contains ``*.warc`` or ``*.warc.gz`` files and ``manifest/``, a Parquet table with
the name and length of each file. The manifest is written last and marks the archive as complete.
"""

import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm import storage
from lapsewatch.llm.frames import settle
from lapsewatch.llm.warc_reader import SPLIT_BYTES, read_records
from lapsewatch.llm.warc_records import encode_record
from lapsewatch.operators.skew import salted_join
from lapsewatch.sources import files

# Values defined by the WARC standard.
_HTTP_RESPONSE = "application/http;msgtype=response"
_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")


def write_page_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    compressed: bool = True,
    file_bytes: int = 2**30,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new ``folder``.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the smallest
    id is written as a response and the others as revisits of it. Only digests are shuffled to find
    duplicates. Files roll over at ``file_bytes``. ``compressed`` gzips each record, as crawlers do.

    Null html and url values are written as empty. Spaces and control characters in a url are
    percent-encoded to prevent header injection. Duplicate rows produce duplicate records. A page
    with a null id is always written as a response and is never referenced by a revisit.
    """
    if files.glob(pages.sparkSession, f"{folder}/*"):
        raise FileExistsError(f"{folder} is not empty")
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(
        F.col("page_id").cast("bigint"), "url", payload.alias("payload")
    )
    pages = pages.withColumn("digest", F.sha2("payload", 256))

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        records = (_encode_page(row, date, compressed) for row in rows)
        for first_record in records:
            name = storage.attempt_file_name("pages") + (
                ".warc.gz" if compressed else ".warc"
            )
            with storage.create(f"{folder}/{name}") as file:
                length = file.write(first_record)
                while length < file_bytes and (record := next(records, None)):
                    length += file.write(record)
            yield pa.record_batch({"name": [name], "length": [length]})

    with_refs = pages.join(
        _revisits(pages, min_revisit_bytes), ["page_id", "digest"], "left"
    )
    with_refs.mapInArrow(write_files, "name string, length bigint").write.parquet(
        f"{folder}/manifest"
    )


def read_page_archive(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read archived pages as ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``html``.

    A revisit is resolved to the html of the response whose ``page_id`` is ``refers_to``.
    """
    return _read_pages(
        spark, folder, split_bytes, {"html": F.col("payload").cast("string")}
    )


def describe_page_archive(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Like :func:`read_page_archive`, with ``payload_bytes`` and ``payload_digest`` replacing html.

    Both are computed from the stored bytes, not copied from headers, and no payload is shuffled.
    """
    payload_cols = {
        "payload_bytes": F.length("payload").cast("bigint"),
        "payload_digest": F.sha2("payload", 256),
    }
    return _read_pages(spark, folder, split_bytes, payload_cols)


def _read_pages(
    spark: SparkSession, folder: str, split_bytes: int, from_payload: dict[str, Column]
) -> DataFrame:
    manifest = spark.read.schema("name string, length bigint").parquet(
        f"{folder}/manifest"
    )
    archives = manifest.withColumn("path", F.concat(F.lit(f"{folder}/"), "name"))
    fields = F.col("fields")
    records = settle(
        read_records(archives, split_bytes).select(
            fields["page-id"].cast("bigint").alias("page_id"),
            fields["warc-target-uri"].alias("url"),
            fields["warc-type"].alias("record_type"),
            F.coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
                "response_id"
            ),
            *(value.alias(name) for name, value in from_payload.items()),
        )
    )
    responses = records.filter("record_type = 'response'")
    revisits = records.filter("record_type = 'revisit'").drop(*from_payload)
    originals = responses.select(
        "response_id", F.col("page_id").alias("refers_to"), *from_payload
    )
    resolved = salted_join(
        revisits, originals.distinct(), "response_id", "left", spread_by="page_id"
    )
    pages = resolved.unionByName(responses, allowMissingColumns=True)
    return pages.select("page_id", "url", "record_type", "refers_to", *from_payload)


def _revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Find pages whose payload duplicates that of a page with a smaller id (``refers_to``).

    The result is materialized so Spark knows its size and shuffles the pages only if it is large.
    """
    digests = settle(
        pages.filter(F.length("payload") >= min_bytes).select("page_id", "digest")
    )
    digest_stats = digests.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.count("*").alias("n")
    )
    duplicates = salted_join(
        digests, digest_stats.filter("n > 1").drop("n"), "digest", spread_by="page_id"
    )
    return settle(duplicates.filter("page_id > refers_to").distinct())


def _encode_page(page: dict, date: str, compressed: bool) -> bytes:
    is_revisit = page["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_HEADER.sub(
            lambda match: quote(match[0]), page["url"] or ""
        ),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": _HTTP_RESPONSE,
    }
    if page["page_id"] is not None:
        fields["Page-ID"] = page["page_id"]
    block = _HTTP_HEADERS % len(page["payload"])
    if is_revisit:
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD
        fields["WARC-Refers-To"] = _record_id(page["refers_to"], page["digest"])
    else:
        block += page["payload"]
    return encode_record(fields, block, compressed)


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"
