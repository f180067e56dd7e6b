"""Test job payload encoding and decoding, using Python's JSON parser as the reference."""

import json

import pytest

from lapsewatch.operators.jobs import decode_jobs, encode_jobs
from lapsewatch.sources.tables import JOB_QUEUE, SUBSCRIBERS
from tests import awkward_rows
from tests.support import to_multiset, make_df

ROW = (8, "vel", 17, False, True, True, "v@x")


def reference_decode(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    def get_long(key):
        value = job.get(key)
        return value if type(value) is int and -(2**63) <= value < 2**63 else None

    def get_flag(key):
        return {0: False, 1: True}.get(get_long(key))

    def get_str(key):
        return job[key] if isinstance(job.get(key), str) else None

    try:
        job = json.loads(payload or "", parse_constant=reject_constant)
    except ValueError:
        job = None
    job = job if isinstance(job, dict) else {}
    required = (
        get_long("id"),
        get_str("username"),
        get_flag("checked"),
        get_flag("valid"),
        get_str("email"),
    )
    if None in required:
        return (*[None] * 7, True)
    return (
        *required[:2],
        get_long("validts"),
        get_flag("confirmed"),
        *required[2:],
        False,
    )


def test_encode_decode_round_trip(spark):
    jobs = encode_jobs(make_df(spark, SUBSCRIBERS, awkward_rows.SUBSCRIBERS)).select(
        "payload"
    )
    assert to_multiset(decode_jobs(jobs).select(*SUBSCRIBERS.columns)) == to_multiset(
        awkward_rows.SUBSCRIBERS
    )


def test_payload_is_compact_single_line_json_with_all_keys_in_order(spark):
    row = (8, 'a"\n', None, False, True, True, "a@x")
    assert encode_jobs(make_df(spark, SUBSCRIBERS, [row])).first().payload == (
        r'{"id":8,"username":"a\"\n","validts":null,'
        '"confirmed":0,"checked":1,"valid":1,"email":"a@x"}'
    )


@pytest.mark.parametrize(
    "whole",
    [
        awkward_rows.payload(ROW).replace(" ", ""),
        awkward_rows.payload(ROW, more={"a": [1, "b"]}),
    ],
    ids=["compact", "loose"],
)
def test_decoding_corrupt_payloads_matches_strict_parser(spark, whole):
    # Synthetic corruption: truncate, delete a character or insert one at every offset.
    offsets = range(len(whole) + 1)
    payloads = {whole[:n] for n in offsets} | {
        whole[:n] + whole[n + 1 :] for n in offsets
    }
    payloads |= {
        whole[:n] + char + whole[n:] for n in offsets for char in '"\\,:{}[]0-.e \t'
    }
    payloads |= {
        whole.replace('"vel"', value)
        for value in ("1e999", "-1E999", "NaN", "1e2", "-0")
    }
    payloads |= {
        whole + suffix for suffix in (',"complete":true}', ',"x":1', ',"job":' + whole)
    }
    payloads |= {whole + suffix for suffix in (f",{whole}", f",{whole}]", ',{"id":0}]')}
    payloads |= {row[-1] for row in awkward_rows.TABLES[JOB_QUEUE]}
    decoded = decode_jobs(
        spark.createDataFrame([(text,) for text in payloads], "payload string")
    )
    assert [
        row for row in decoded.collect() if row[1:] != reference_decode(row.payload)
    ] == []
