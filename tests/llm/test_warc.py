from __future__ import annotations

import base64
import gzip
import re
from hashlib import sha1

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    to_multiset,
    create_df,
    generate_text,
    setting,
    write_tables,
)
from tidebook.llm import queries
from tidebook.llm.warc import coalesce_ranges, read_index, read_pages, write_archive
from tidebook.llm.warc_records import build_page_record, parse_page_record

# The third URL and the fourth payload are synthetic values that mimic WARC record syntax.
EDGE_CASE_PAGES = [
    (1, "http://a.example/ü x", "<p>same</p>"),
    (9, None, "<p>same</p>"),
    (2, "http://a.example/\r\n\r\nWARC-Type: revisit", None),
    (4, "", "é😀\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (3, "http://b.example/", ""),
    (None, "http://c.example/", "<p>same</p>"),
    (None, None, "no id"),
    (5, "http://d.example/", "twice"),
    (5, "http://d.example/", "twice"),
    (5, "http://e.example/", generate_text(1, 1000) * 900),
]


def expected_records(pages):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        matching_ids = [
            other_id
            for other_id, _, content in pages
            if (content or "") == (html or "") and other_id is not None
        ]
        dedup_fields = (
            ("response", None)
            if page_id == max(matching_ids, default=None)
            else ("revisit", max(matching_ids))
        )
        yield page_id, len(payload), base64.b32encode(
            sha1(payload).digest()
        ).decode(), *dedup_fields


def test_sample_round_trips(spark, sample):
    pages = list(zip(*pq.read_table(f"{sample}/pages.parquet").to_pydict().values()))
    assert to_multiset(queries.warc_round_trip(spark, sample)) == to_multiset(
        expected_records(pages)
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
@pytest.mark.parametrize("pages", [EDGE_CASE_PAGES, []], ids=["odd rows", "no rows"])
def test_handles_edge_cases_and_empty_input(spark, tmp_path, pages, broadcast_limit):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_limit):
        assert to_multiset(
            queries.warc_round_trip(spark, write_tables(tmp_path, pages=pages))
        ) == to_multiset(expected_records(pages))


def test_reads_filtered_pages_across_multiple_files(spark, tmp_path):
    write_archive(
        create_df(spark, EDGE_CASE_PAGES, "pages").coalesce(1),
        str(tmp_path),
        min_revisit_bytes=1,
        file_bytes=1200,
    )
    index_df = read_index(spark, str(tmp_path))
    assert index_df.select("file").distinct().count() > 2
    assert {
        row.page_id for row in index_df.where("record_type = 'revisit'").collect()
    } == {1, None}
    expected = [
        (page_id, url, html or "")
        for page_id, url, html in EDGE_CASE_PAGES
        if page_id and page_id < 9
    ]
    assert to_multiset(read_pages(spark, str(tmp_path), "page_id < 9")) == to_multiset(
        expected
    )


def test_output_is_standard_warc_readable_without_index(spark, tmp_path):
    write_archive(create_df(spark, EDGE_CASE_PAGES, "pages").coalesce(1), str(tmp_path))
    [warc_file] = (tmp_path / "records").iterdir()
    remaining = gzip.decompress(warc_file.read_bytes())
    records = []
    while remaining:
        header, remaining = remaining.split(b"\r\n\r\n", 1)
        records.append(
            fields := dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode()))
        )
        assert header.startswith(b"WARC/1.1\r\n") and remaining[
            int(fields["Content-Length"]) :
        ].startswith(b"\r\n\r\n")
        remaining = remaining[int(fields["Content-Length"]) + 4 :]
    responses = {
        record["WARC-Record-ID"]: record
        for record in records
        if record["WARC-Type"] == "response"
    }
    revisits = [record for record in records if record["WARC-Type"] == "revisit"]
    assert (records[0]["WARC-Type"], len(records), len(revisits)) == (
        "warcinfo",
        1 + len(EDGE_CASE_PAGES),
        3,
    )
    assert len({record["WARC-Record-ID"] for record in records}) == len(records)
    for revisit in revisits:
        assert (
            responses[revisit["WARC-Refers-To"]]["WARC-Payload-Digest"]
            == revisit["WARC-Payload-Digest"]
        )


def test_duplicate_payloads_do_not_cause_partition_skew(without_broadcasts, tmp_path):
    pages = [
        (page_id, None, "same" * 500 if page_id % 10 else str(page_id))
        for page_id in range(20_000)
    ]
    with setting(without_broadcasts, "spark.sql.adaptive.enabled", "false"):
        write_archive(create_df(without_broadcasts, pages, "pages"), str(tmp_path))
    index_df = read_index(without_broadcasts, str(tmp_path))
    assert to_multiset(index_df.select("record_type")) == {
        ("response",): 2001,
        ("revisit",): 17_999,
    }
    assert max(to_multiset(index_df.select("file")).values()) < len(pages) / 4


def test_coalesces_byte_ranges_within_max_gap():
    entries = [{"offset": offset, "length": 10} for offset in (0, 10, 25, 41, 41, 100)]
    groups = coalesce_ranges(entries, max_gap=5)
    assert [[entry["offset"] for entry in group] for group in groups] == [
        [0, 10, 25],
        [41, 41],
        [100],
    ]


def test_rejects_payload_digest_mismatch():
    page = {
        "page_id": 1,
        "url": None,
        "payload": b"changed",
        "sha1": sha1(b"written").hexdigest(),
        "original": None,
    }
    with pytest.raises(ValueError, match="damaged"):
        parse_page_record(build_page_record(page, "2020-01-01T00:00:00Z", level=1))
