"""Tests for reading WARC files and resolving revisit records, checked against a brute-force history search."""

import gzip
import random
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.compare import to_sorted_dicts, to_sorted_rows
from zonewatt.llm.revisits import resolve_revisits
from zonewatt.llm.warc import canonicalise_url, parse_records, read_warc

URL = "http://a.example/"


def make_warc_record(
    record_id: str,
    seconds: int | None,
    status: int,
    headers: str = "",
    url: str = URL,
    body: bytes = b"",
) -> bytes:
    """Build a synthetic WARC record. `headers` is a pipe-delimited string of HTTP headers."""
    http = (
        "\r\n".join(
            [f"HTTP/1.1 {status} X", *filter(None, headers.split("|")), "", ""]
        ).encode()
        + body
    )
    date = (
        "soon"
        if seconds is None
        else f"{datetime(2024, 3, 10, tzinfo=UTC) + timedelta(seconds=seconds):%FT%TZ}"
    )
    fields = {
        "Type": "revisit" if status == 304 else "response",
        "Record-ID": record_id,
        "Target-URI": url,
        "Date": date,
    }
    lines = [
        "WARC/1.1",
        *(f"WARC-{field}: {value}" for field, value in fields.items()),
        f"content-length: {len(http)}",
    ]
    return "\r\n".join([*lines, "", ""]).encode() + http


def make_parsed_df(spark, records: list[bytes | None]) -> DataFrame:
    return parse_records(
        spark.createDataFrame([(raw,) for raw in records], "record binary")
    )


def test_canonicalises_urls(spark):
    canonical_urls = {
        "HTTP://user@A.Example.:80": URL,
        "<https://a.example:443/x/./y/../Z?b=2&utm_source=feed&a=1#top>": "https://a.example/x/Z?a=1&b=2",
        "https://a.example:80/%7euser/%2f%zz/..?": "https://a.example:80/~user/",
        "http://[::1]:8080/../a//b%2fc": "http://[::1]:8080/a//b%2Fc",
        "/relative": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in canonical_urls], "url string")
    assert (
        dict(urls_df.select("url", canonicalise_url(F.col("url"))).collect())
        == canonical_urls
    )


def test_splits_files_into_records_and_restores_payload_with_merged_headers(
    spark, tmp_path
):
    body = bytes(range(256)) * 8000 + b"\r\n\r\nWARC/1.1\r\n"
    response = make_warc_record(
        "r",
        0,
        200,
        'Content-Type: image/png|Vary: A|Vary: B|ETag: "1"|X-Long: a| \tb',
        body=body,
    )
    revisit = make_warc_record(
        "v",
        9,
        304,
        'etag: W/"1"|VARY: C|Content-Type: text/plain|Connection: close',
        "HTTP://A.example#x",
    )
    (tmp_path / "one.warc").write_bytes(
        response + b"\r\n\r\nstray line\r\n" + make_warc_record("e", 5, 500)
    )
    (tmp_path / "two.warc.gz").write_bytes(
        gzip.compress(revisit)
        + gzip.compress(make_warc_record("t", 7, 200, body=b"cut")[:-1])
    )
    (row,) = to_sorted_dicts(
        resolve_revisits(parse_records(read_warc(spark, str(tmp_path))))
    )
    assert (
        row["outcome"],
        row["original_id"],
        row["status"],
        row["payload"] == body,
    ) == ("resolved", "r", 200, True)
    merged_headers = [
        ("content-type", "image/png"),
        ("x-long", "a b"),
        ("etag", 'W/"1"'),
        ("vary", "C"),
    ]
    assert [tuple(header.values()) for header in row["headers"]] == merged_headers


def test_corrupt_gzip_member_yields_null_and_other_members_are_read(spark, tmp_path):
    records = [
        make_warc_record(f"r{n}", n, 200, body=random.Random(n).randbytes(10**n))
        for n in range(6)
    ]
    members = [gzip.compress(record + b"\r\n\r\n") for record in records]
    # Simulate a corrupt member, a truncated member, and a Content-Length far larger than the file.
    members[1], members[5] = (
        members[1][:20] + bytes(30) + members[1][50:],
        members[5][:5000],
    )
    bad_length_record = b"WARC/1.1\r\nContent-Length: 9999999999\r\n\r\nshort"
    files = {
        "damaged": b"".join(members),
        "whole": gzip.compress(b"".join(records)),
        "boastful": bad_length_record,
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    records_by_file = {name: [] for name in files}
    for path, raw in read_warc(spark, str(tmp_path)).collect():
        records_by_file[path.rpartition("/")[2]].append(raw)
    assert records_by_file == {
        "damaged": [records[0], None, *records[2:5], None],
        "whole": records,
        "boastful": [bad_length_record],
    }


def test_outcomes_match_brute_force_history_search(spark):
    rng, visits = random.Random(0), []
    for i in range(600):
        validators = {
            header: rng.choice("ab")
            for header in ("ETag", "Last-Modified")
            if rng.random() < 0.6
        }
        url = URL + rng.choice(["", str(rng.randrange(40))])
        visits.append(
            (
                rng.randrange(60) * 17,
                f"r{i:03}",
                rng.choice([200, 304, 304, 404]),
                url,
                validators,
            )
        )
    expected = []
    for seconds, record_id, _, url, validators in (
        visit for visit in visits if visit[2] == 304
    ):
        prior_responses = [
            visit for visit in visits if visit[0] < seconds and visit[2:4] == (200, url)
        ]
        _, original_id, _, _, original_validators = max(
            prior_responses, default=[None] * 4 + [{}]
        )
        matches = [
            value == original_validators[header]
            for header, value in validators.items()
            if header in original_validators
        ]
        outcome = (
            ("resolved" if matches[0] else "mismatch") if matches else "unverified"
        )
        payload = (
            original_id.encode() if original_id and outcome != "mismatch" else None
        )
        expected.append(
            (record_id, outcome if original_id else "no_response", original_id, payload)
        )
    records = [
        make_warc_record(
            record_id,
            seconds,
            status,
            "|".join(map(": ".join, validators.items())),
            url,
            record_id.encode(),
        )
        for seconds, record_id, status, url, validators in visits
    ]
    resolved_df = resolve_revisits(make_parsed_df(spark, records))
    assert (
        to_sorted_rows(resolved_df, "record_id", "outcome", "original_id", "payload")
        == expected
    )


def test_handles_malformed_records_duplicates_column_collisions_and_empty_input(spark):
    records = [
        None,
        b"",
        b"\xff junk",
        make_warc_record("late", None, 304),
        make_warc_record("where", 1, 304, url=""),
    ]
    records += 2 * [make_warc_record("", 0, 200), make_warc_record("v", 1, 304)]
    parsed_df = make_parsed_df(spark, records).withColumns(
        {name: F.lit("mine") for name in ("row", "url", "outcome", "is_full")}
    )
    assert to_sorted_rows(
        resolve_revisits(parsed_df), "record_id", "outcome", "original_id", "payload"
    ) == [
        ("late", "bad_record", None, None),
        *[("v", "unverified", None, b"")] * 2,
        ("where", "bad_record", None, None),
    ]
    assert to_sorted_rows(resolve_revisits(parsed_df.limit(0))) == []
