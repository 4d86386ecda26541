import random
from datetime import timedelta

import pyarrow as pa

from tests.llm.corpus import collect_by_id, with_conflicting_columns
from tests.support import (
    parse_utc,
    get_final_plan,
    make_df_from_columns,
    settings,
    values,
)
from txnmart.llm.revisits import canonicalize_url, resolve_revisits

NOT_MODIFIED_PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"
RECORD_SCHEMA = pa.schema(
    dict.fromkeys(
        ["record_id", "warc_type", "target_uri", "profile", "truncated", "http_head"],
        pa.string(),
    )
    | {"warc_date": pa.timestamp("us", "UTC"), "payload": pa.binary()}
)


def make_record(
    name: str | None,
    path: str,
    offset_seconds: int,
    head_lines: list[str],
    /,
    **fields: object,
) -> dict:
    capture_fields = {
        "target_uri": f"http://example.com/{path}",
        "warc_date": parse_utc("2026-01-01") + timedelta(seconds=offset_seconds),
    }
    return (
        {"record_id": name, "http_head": "\r\n".join(head_lines)}
        | capture_fields
        | fields
    )


def make_response(
    name: str | None, path: str, offset_seconds: int, *headers: str, **fields: object
) -> dict:
    defaults = {"warc_type": "response", "payload": f"body of {name}".encode()}
    return make_record(
        name, path, offset_seconds, ["HTTP/1.1 200 OK", *headers], **defaults | fields
    )


def make_revisit(
    name: str | None, path: str, offset_seconds: int, *headers: str, **fields: object
) -> dict:
    defaults = {"warc_type": "revisit", "profile": NOT_MODIFIED_PROFILE}
    return make_record(
        name,
        path,
        offset_seconds,
        ["HTTP/1.1 304 Not Modified", *headers],
        **defaults | fields,
    )


def resolve_records(spark, *records: dict):
    return resolve_revisits(
        with_conflicting_columns(
            spark.createDataFrame(pa.Table.from_pylist(list(records), RECORD_SCHEMA))
        )
    )


def test_canonicalizes_equivalent_urls(spark):
    expected = {
        " <HTTP://User@Example.COM:80?b=2&utm_source=x&a=1#top>": "http://example.com/?a=1&b=2",
        "https://example.com:443/A/b?": "https://example.com/A/b",
        "https://example.com:80/?fbclid=1": "https://example.com:80/",
        "example.com/no-scheme": None,
        "": None,
        None: None,
    }
    assert (
        dict(
            values(
                make_df_from_columns(spark, url=list(expected)).select(
                    "url", canonicalize_url("url")
                )
            )
        )
        == expected
    )


def test_revisit_resolves_to_latest_prior_complete_response(spark):
    result_df = resolve_records(
        spark,
        *(
            make_response(name, "p", offset_seconds)
            for name, offset_seconds in [
                ("old", 1),
                ("tie-a", 2),
                ("tie-b", 2),
                ("tie-b", 2),
                (None, 3),
            ]
        ),
        make_response("cut", "p", 4, truncated="length"),
        make_response("bodiless", "p", 4, payload=None),
        make_response("partial", "p", 4, http_head="HTTP/1.1 206 Partial Content"),
        make_response("headless", "p", 4, http_head=None),
        make_response("undated", "p", 0, warc_date=None),
        make_response("nowhere", "p", 0, target_uri=None),
        make_response("simultaneous", "p", 5),
        *[make_revisit("twice", "p#part", 5)] * 2,
        make_revisit(None, "p", 6, http_head=None),
        make_revisit("early", "p", 1),
        make_revisit("elsewhere", "q", 9),
        make_revisit("no date", "p", 9, warc_date=None),
        make_revisit("no url", "p", 9, target_uri=None),
        make_revisit(
            "other profile",
            "p",
            9,
            profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ),
        {},
    )
    unresolved = [
        (name, "no_response", None)
        for name in ("early", "elsewhere", "no date", "no url")
    ]
    resolved = [
        *[("twice", "resolved", b"body of tie-b")] * 2,
        (None, "resolved", b"body of simultaneous"),
    ]
    assert values(result_df, "record_id", "outcome", "payload") == unresolved + resolved
    assert values(resolve_records(spark)) == []


def test_etag_and_last_modified_determine_outcome(spark):
    monday = "Last-Modified: Mon, 01 Dec 2025 00:00:00 GMT"
    friday = "Last-Modified: Fri, 05 Dec 2025 00:00:00 GMT"
    cases = [
        (['ETag: "a"'], ['etag:  "a" '], "resolved"),
        (['ETag: "a"'], ['ETag: W/"a"'], "resolved"),
        (['ETag: W/"a"'], ['ETag: "a"'], "validator_mismatch"),
        (['ETag: "a"', monday], ['ETag: "b"', monday], "validator_mismatch"),
        (['ETag: "a"', monday], [monday], "resolved"),
        ([monday], [friday], "validator_mismatch"),
        ([monday], ['ETag: "a"'], "unverifiable"),
        (['ETag: "a"'], [], "unverifiable"),
        ([], [], "resolved"),
    ]
    records = [
        make_response(f"r{i}", str(i), 1, *stored_headers)
        for i, (stored_headers, _, _) in enumerate(cases)
    ]
    records += [
        make_revisit(str(i), str(i), 2, *revisit_headers)
        for i, (_, revisit_headers, _) in enumerate(cases)
    ]
    results = collect_by_id(resolve_records(spark, *records), "record_id")
    assert [results[str(i)]["outcome"] for i in range(len(cases))] == [
        outcome for *_, outcome in cases
    ]
    assert all(
        (row["payload"] is None) == (row["outcome"] != "resolved")
        for row in results.values()
    )


def test_only_permitted_headers_are_merged(spark):
    stored_headers = [
        "Content-Length: 9",
        "Content-Type: text/html",
        "Link: <a>",
        "Link: <b>",
        "Server: old",
        "X-Hop: old",
        "junk",
    ]
    revisit_headers = [
        "content-length: 0",
        "LINK: <c>;\r\n\trel=next",
        "Connection: close, X-Hop",
        "X-Hop: new",
        "Date: 10:30",
    ]
    payload = b"\xff" * 3_000_000
    (row,) = collect_by_id(
        resolve_records(
            spark,
            make_response("r", "p", 1, *stored_headers, payload=payload),
            make_revisit("v", "p", 2, *revisit_headers),
        ),
        "url",
    ).values()
    assert row["payload"] == payload
    assert [": ".join(header.values()) for header in row["headers"]] == [
        "content-length: 9",
        "content-type: text/html",
        "server: old",
        "x-hop: old",
        "link: <c>; rel=next",
        "date: 10:30",
    ]


def test_skewed_url_across_many_partitions_matches_brute_force(spark):
    rng = random.Random(0)
    visits = [
        (
            f"id{i}",
            rng.choice(["hot", "hot", str(rng.randrange(50))]),
            rng.randrange(900),
        )
        for i in range(3000)
    ]
    responses, revisits = visits[:60], visits[60:]
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf_overrides):
        result_df = resolve_records(
            spark,
            *(make_response(*visit) for visit in responses),
            *(make_revisit(*visit) for visit in revisits),
        )
        original_ids = dict(values(result_df, "record_id", "original_id"))
        assert "Python" not in get_final_plan(result_df)
    for revisit_id, revisit_path, revisit_time in revisits:
        candidates = [
            (time, response_id)
            for response_id, path, time in responses
            if path == revisit_path and time < revisit_time
        ]
        assert original_ids[revisit_id] == max(candidates, default=(0, None))[1]
