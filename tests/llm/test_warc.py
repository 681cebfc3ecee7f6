"""Tests for WARC I/O and revisit resolution. All records and URLs are synthetic test data."""

import gzip
import random
from datetime import datetime, timedelta, timezone

import pytest

from gridtally.llm import urls
from gridtally.llm.revisits import NOT_MODIFIED_PROFILE, resolve_revisits
from gridtally.llm.warc import WARC_HEADER_FIELDS, read_warc, write_warc
from tests.llm.corpus import make_df_from_rows, with_conflicting_columns

RECORD_FIELD_TYPES = {
    **dict.fromkeys(WARC_HEADER_FIELDS, "string"),
    "date": "timestamp",
    "status": "int",
    "headers": "array<struct<name string, value string>>",
    "payload": "binary",
    "intact": "boolean",
}


def make_record(record_id, url, day, headers=(), **overrides) -> dict:
    start = datetime(2025, 3, 29, 2, 30, tzinfo=timezone.utc)
    date = None if day is None else start + timedelta(day)
    fields = {
        "record_id": record_id,
        "url": url and f"http://{url}",
        "date": date,
        "intact": True,
    }
    return fields | {"headers": list(dict(headers).items())} | overrides


def response(record_id, url, day, headers=(), **overrides) -> dict:
    defaults = {
        "warc_type": "response",
        "status": 200,
        "payload": str(record_id).encode(),
    }
    return make_record(record_id, url, day, headers, **defaults | overrides)


def revisit(record_id, url, day, headers=(), **overrides) -> dict:
    defaults = {
        "warc_type": "revisit",
        "status": 304,
        "profile": NOT_MODIFIED_PROFILE,
        "payload": b"",
    }
    return make_record(record_id, url, day, headers, **defaults | overrides)


def make_records_df(spark, rows):
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in RECORD_FIELD_TYPES.items()
    )
    return make_df_from_rows(
        spark, schema, [[row.get(name) for name in RECORD_FIELD_TYPES] for row in rows]
    )


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_warc_round_trip_is_lossless(spark, tmp_path, compression):
    nested_warc = b"\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\nContent-Length: 1\r\n\r\nx\r\n\r\nWARC/"
    payloads = [
        b"",
        nested_warc,
        bytes(range(256)),
        b"\r\n\r\n",
        random.Random(0).randbytes(3_000_000),
    ]
    headers = {"X": "ü: 1"}
    rows = [
        response(f"r{n}", "a.test/é", n, headers, payload=p)
        for n, p in enumerate(payloads)
    ]
    rows += [
        revisit("s", None, None, {"ETag": '"1"'}),
        response("t", "b.test", 1.25, status=None),
    ]
    records_df = make_records_df(spark, rows)
    write_warc(
        with_conflicting_columns(records_df).coalesce(1),
        str(tmp_path / "archives"),
        compression,
    )
    result_df = read_warc(spark, str(tmp_path / "archives")).select(records_df.columns)
    assert result_df.orderBy("record_id").collect() == records_df.collect()


def test_reader_recovers_from_corrupt_records_in_separate_gzip_members(spark, tmp_path):
    # Some Content-Length values are deliberately incorrect, non-numeric or far too large.
    lengths = [b"4", b"2", b"4", b"90", b"4", b"?", b"9" * 15, b"4", b"500"]
    template = b"WARC/1.0\r\nwarc-record-id: %d\r\nWARC-Date: never\r\n"
    template += b"Content-Length: %s\r\n\r\nbody\r\n\r\n"
    members = (
        gzip.compress(template % id_and_length) for id_and_length in enumerate(lengths)
    )
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(members))
    records = read_warc(spark, str(tmp_path)).orderBy("record_id").collect()
    assert [row.intact for row in records] == [length == b"4" for length in lengths]
    assert {(bytes(row.payload), row.date) for row in records if row.intact} == {
        (b"body", None)
    }


def test_canonicalizes_urls(spark):
    expected = {
        "<HTTP://A.Test:80>": "http://a.test/",
        "https://a.test:443/P?b=2&utm_source=x&a=1#top": "https://a.test/P?a=1&b=2",
        "https://a.test:80/?gclid=1&": "https://a.test:80/",
        "dns:A.test": "dns:A.test",
        " ": None,
        None: None,
    }
    urls_df = make_df_from_rows(spark, "url string", zip(expected))
    assert (
        dict(urls_df.select("url", urls.canonicalize_url("url")).collect()) == expected
    )


def test_revisits_resolve_to_latest_prior_complete_response_when_validators_match(
    spark,
):
    etag_1 = {"ETag": '"1"'}
    etag_2 = {"etag": '"2"'}
    weak_etag = {"ETag": 'W/"2"'}
    modified_mon = {"Last-Modified": "Mon"}
    modified_fri = {"Last-Modified": "Fri"}
    original_headers = {
        "Content-Type": "text/html",
        "Content-Length": "3",
        "expires": "old",
    }
    revisit_headers = {"Content-Length": "0", "Expires": "new", "Set-Cookie": "a=b"}
    responses = [
        response("old", "a.test", 1, etag_1),
        response(
            "new",
            "A.test:80/#top",
            3,
            etag_2 | modified_mon | original_headers,
            payload_digest="sha1:A",
        ),
        response("error", "a.test", 4, status=500),
        response("cut", "a.test", 4, truncated="length"),
        response("damaged", "a.test", 4, intact=False),
        response("undated", "a.test", None, etag_1),
        response("nowhere", None, 1, etag_1),
        response("tie a", "b.test", 1, weak_etag),
        *[response("tie b", "b.test", 1, weak_etag, payload=None)] * 2,
    ]
    cases = [
        (revisit("early", "a.test", 0, etag_1), None, "no_earlier_response"),
        (revisit("same time", "a.test", 3, etag_1), "old", "resolved"),
        (
            revisit("merged", "a.test/?utm_term=x", 5, etag_2 | revisit_headers),
            "new",
            "resolved",
        ),
        (revisit("stale", "a.test", 5, etag_1 | modified_mon), "new", "etag_mismatch"),
        (revisit("weak", "a.test", 5, weak_etag | modified_fri), "new", "resolved"),
        (revisit("strong", "b.test", 5, etag_2), "tie b", "etag_mismatch"),
        (revisit("by time", "a.test", 5, modified_mon), "new", "resolved"),
        (revisit("later", "a.test", 5, modified_fri), "new", "last_modified_mismatch"),
        (
            revisit("other", "a.test", 5, etag_2, payload_digest="sha1:B"),
            "new",
            "digest_mismatch",
        ),
        (revisit("by id", "a.test", 5, refers_to="new"), "new", "resolved"),
        (revisit("bare", "a.test", 5) | {"headers": None}, "new", "no_validator"),
        (revisit("no url", None, 5, etag_1), None, "no_earlier_response"),
        (revisit("no date", "a.test", None, etag_1), None, "no_earlier_response"),
        *[(revisit(None, "b.test", 5, weak_etag), "tie b", "resolved")] * 2,
    ]
    for day in range(600):
        etag = {"ETag": str(day // 200)}
        responses += [response(f"hot {day}", "hot.test", day, etag)] * (day % 200 == 0)
        revisit_record = revisit(str(day), "hot.test", day + 0.5, etag)
        cases.append((revisit_record, f"hot {day - day % 200}", "resolved"))
    records_df = with_conflicting_columns(
        make_records_df(spark, responses + [case[0] for case in cases])
    )
    results = resolve_revisits(records_df).collect()
    results_by_id = {row.record_id: row for row in results}
    assert len(results) == len(cases)
    for revisit_record, original_id, outcome in cases:
        row = results_by_id[revisit_record["record_id"]]
        assert (row.original_id, row.outcome) == (original_id, outcome), revisit_record
        expected_payload = b"" if original_id == "tie b" else str(original_id).encode()
        assert row.payload == (expected_payload if outcome == "resolved" else None)
    del original_headers["expires"]
    assert dict(
        results_by_id["merged"].headers
    ) == etag_2 | modified_mon | original_headers | {"Expires": "new"}


def test_empty_input_returns_no_revisits(spark, tmp_path):
    write_warc(make_records_df(spark, []), str(tmp_path / "archives"))
    assert (
        resolve_revisits(read_warc(spark, str(tmp_path / "archives"))).collect() == []
    )
