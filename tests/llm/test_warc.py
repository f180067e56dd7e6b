import gzip
import os
from datetime import datetime, timezone
from itertools import accumulate
from unittest.mock import patch

import pytest

from lapsewatch.llm import page_archive
from lapsewatch.llm.page_archive import (
    describe_page_archive,
    read_page_archive,
    write_page_archive,
)
from lapsewatch.llm.warc_reader import find_candidates, list_archives, read_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    random_text,
    with_clashing_columns,
)

SCHEMA = "page_id bigint, url string, html string"
NOON = datetime(2024, 1, 1, 12, tzinfo=timezone.utc)


def make_warc_record(payload):
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n" % len(
        payload
    )
    return header + payload + b"\r\n\r\n"


# Synthetic payloads that resemble WARC records: nested, truncated, or sharing the outer terminator.
WARC_LIKE_PAYLOADS = [
    b"".join(make_warc_record(random_text(n, 9).encode()) for n in range(12)),
    make_warc_record(make_warc_record(b"twice inside")),
    b"WARC/1.1\r\nContent-Length: 999999999999\r\n\r\n",
    make_warc_record(b"ends with its host")[:-4],
    gzip.compress(make_warc_record(b"zipped")) * 9,
    b"",
]


@pytest.mark.parametrize(
    "pack", [bytes, lambda raw: gzip.compress(raw, 0)], ids=["plain", "gzip"]
)
def test_reads_only_top_level_records(spark, tmp_path, pack):
    payloads = WARC_LIKE_PAYLOADS * 2
    records = [pack(make_warc_record(payload)) for payload in payloads]
    (tmp_path / "a b+c.warc").write_bytes(b"".join(records))
    (tmp_path / "empty.warc").touch()
    archives = list_archives(spark, f"{tmp_path}/*.warc")
    actual = read_records(archives.union(archives), split_bytes=397).select(
        "offset", "payload"
    )
    offsets = accumulate(map(len, records), initial=0)
    assert sorted(map(tuple, actual.collect())) == list(zip(offsets, payloads))
    single_split = archives.filter("length > 0").selectExpr("path", "0 AS split")
    assert find_candidates(single_split, 10**6).count() > 2 * len(payloads)


def test_corrupt_archive_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record(b"a" * 90) + b"junk" * 30 + make_warc_record(b"lost")
    )
    archives = list_archives(spark, f"{tmp_path}/*.warc")
    assert read_records(archives, 100, strict=False).count() == 1
    with pytest.raises(Exception, match="no whole record at offset 147"):
        read_records(archives, 100).count()


@pytest.mark.parametrize("compressed", [False, True])
@pytest.mark.usefixtures("no_broadcasts")
def test_edge_case_pages_round_trip(spark, tmp_path, compressed):
    duplicate_html, small_html = "é" * 50, "x" * 99
    rows = [
        (n, f"http://example.org/{n}", html) for n, html in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(20, "a\r\nWARC-Type: revisit", WARC_LIKE_PAYLOADS[0].decode())]
    rows += [(21, None, small_html), (22, "", small_html)]
    rows += [
        (30, "u", duplicate_html),
        (30, "u", duplicate_html),
        (None, "u", duplicate_html),
        (31, "u", duplicate_html),
    ]
    rows += [(page_id, "u", duplicate_html) for page_id in range(31, 1000)]
    pages = with_clashing_columns(spark.createDataFrame(rows[::-1], SCHEMA))
    write_page_archive(
        pages, str(tmp_path), NOON, compressed=compressed, file_bytes=100_000
    )
    expected = [
        (page_id, "a%0D%0AWARC-Type:%20revisit" if page_id == 20 else url or "")
        + (("revisit", 30) if (page_id or 0) > 30 else ("response", None))
        + (html or "",)
        for page_id, url, html in rows
    ]
    actual = read_page_archive(spark, str(tmp_path), split_bytes=40_000)
    assert sorted_rows(actual.collect()) == sorted_rows(expected)
    with pytest.raises(FileExistsError):
        write_page_archive(pages, str(tmp_path), NOON)


def test_retried_write_task_does_not_duplicate_records(spark, tmp_path):
    marker = tmp_path / "has died"
    archive_dir = tmp_path / "archive"

    def crash_once(batches):
        yield from batches
        if not marker.exists():
            marker.touch()
            os._exit(1)

    def empty_revisits(*_):
        return spark.createDataFrame(
            [], "page_id bigint, digest string, refers_to bigint"
        ).limit(0)

    pages = spark.range(30_000, numPartitions=1).selectExpr(
        "id page_id", "'u' url", "'x' html"
    )
    with patch.object(page_archive, "_revisits", empty_revisits):
        write_page_archive(
            pages.mapInArrow(crash_once, pages.schema), str(archive_dir), NOON
        )
    assert (
        marker.exists()
        and describe_page_archive(spark, str(archive_dir)).count() == 30_000
    )


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_page_archive(spark.createDataFrame([], SCHEMA), str(tmp_path), NOON)
    assert describe_page_archive(spark, str(tmp_path)).count() == 0
