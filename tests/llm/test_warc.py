"""Tests for deduplicated WARC archives. All pages and corrupt files are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from termtide.llm import queries, warc
from tests.llm.support import make_text, write_dataset, table, with_clashing_columns
from tests.support import assert_same_rows, capture_spark_events

EDGE_CASE_TEXT = "é🙂\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"


def digest(html: str) -> str:
    return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


def read_gzip_members(directory: Path) -> list[tuple[dict, bytes]]:
    """Return each gzip member's WARC headers and content block without the library's parser."""
    records = []
    for file in directory.glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
            version, *lines = header.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            assert (version, block[int(fields["Content-Length"]) :]) == (
                "WARC/1.1",
                b"\r\n\r\n",
            )
            records.append((fields, block[:-4]))
            remaining = decompressor.unused_data
    return records


def round_trip(pages, directory: Path, **options):
    return warc.resolve_revisits(
        warc.read_archives(warc.write_archives(pages, str(directory), **options))
    )


def test_revisit_references_original_response_and_omits_payload(spark, tmp_path):
    pages = table(
        spark,
        [(2, "http://b/ é\r\nX: y", "<p>same"), (1, "http://a/", "<p>same")],
        "pages",
    )
    warc.write_archives(pages, str(tmp_path), datetime(2023, 1, 2, 3, 4, 5, tzinfo=UTC))
    by_type = {
        fields["WARC-Type"]: (fields, block)
        for fields, block in read_gzip_members(tmp_path)
    }
    (response, response_block), (revisit, revisit_block) = (
        by_type["response"],
        by_type["revisit"],
    )
    assert response_block == revisit_block + b"<p>same"
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert (
        revisit["WARC-Refers-To-Target-URI"]
        == response["WARC-Target-URI"]
        == "http://a/"
    )
    assert (
        revisit["WARC-Refers-To-Date"]
        == response["WARC-Date"]
        == "2023-01-02T03:04:05Z"
    )
    assert revisit["WARC-Payload-Digest"] == response["WARC-Payload-Digest"]
    assert response["WARC-Payload-Digest"] == f"sha1:{digest('<p>same')}"
    assert revisit["WARC-Block-Digest"] == f"sha1:{digest(revisit_block.decode())}"
    assert revisit["WARC-Target-URI"] == "http://b/%20%C3%A9%0D%0AX:%20y"


@pytest.mark.usefixtures("beyond_broadcast")
def test_payloads_round_trip_across_many_small_files(spark, tmp_path):
    bodies = [
        EDGE_CASE_TEXT if n % 3 == 0 else make_text(20, n % 200) for n in range(900)
    ] + [make_text(400_000, 0)]
    pages = table(
        spark, [(n, f"http://a/{n}", html) for n, html in enumerate(bodies)], "pages"
    )
    resolved = round_trip(pages, tmp_path / "a folder", file_bytes=20_000)
    first_ids = {html: bodies.index(html) for html in bodies}
    expected = [
        (n, h.encode(), None if first_ids[h] == n else first_ids[h])
        for n, h in enumerate(bodies)
    ]
    assert_same_rows(resolved.select("page_id", "payload", "refers_to"), expected)
    assert len(list((tmp_path / "a folder").glob("*.warc.gz"))) > 16


def test_payload_without_revisits_is_not_shuffled(spark, tmp_path):
    bodies = [make_text(100_000, 0), "again", "again"]
    pages = table(spark, [(n, None, html) for n, html in enumerate(bodies)], "pages")
    records = warc.read_archives(warc.write_archives(pages, str(tmp_path / "warc")))
    payloads = {}

    def collect_payloads() -> None:
        payloads.update(
            warc.resolve_revisits(records).select("page_id", "payload").collect()
        )

    task_metrics = [
        event.get("Task Metrics")
        for event in capture_spark_events(spark, tmp_path, collect_payloads)
    ]
    shuffle_bytes = sum(
        m["Shuffle Write Metrics"]["Shuffle Bytes Written"] for m in task_metrics if m
    )
    assert payloads == {n: html.encode() for n, html in enumerate(bodies)}
    assert 0 < shuffle_bytes < len(bodies[0]) / 10


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = table(
        spark,
        [(n, None, html) for n, html in enumerate(["ab", "ab", "éa", "éa"])],
        "pages",
    )
    resolved = round_trip(pages, tmp_path, min_revisit_bytes=3)
    assert_same_rows(
        resolved.select("page_id", "refers_to"),
        [(0, None), (1, None), (2, None), (3, 2)],
    )


def test_handles_edge_case_rows_and_empty_input(spark, tmp_path):
    rows = [(None, None, None), *[(5, "http://a/", ""), (6, "http://b/", None)] * 2]
    resolved = round_trip(
        with_clashing_columns(table(spark, rows, "pages")), tmp_path / "odd"
    )
    assert_same_rows(
        resolved.select("page_id", "url", "record_type", "refers_to"),
        [
            (None, "about:blank", "revisit", 5),
            (5, "http://a/", "response", None),
            (6, "http://b/", "revisit", 5),
        ],
    )
    assert round_trip(table(spark, [], "pages"), tmp_path / "empty").collect() == []


def test_manifest_excludes_orphan_files_from_failed_tasks(spark, tmp_path):
    warc.write_archives(table(spark, [(1, "http://a/", "x")], "pages"), str(tmp_path))
    (archive_path,) = tmp_path.glob("*.warc.gz")
    (tmp_path / "lost.warc.gz").write_bytes(archive_path.read_bytes())
    assert warc.read_archives(warc.read_manifest(spark, str(tmp_path))).count() == 1


def test_resolves_third_party_revisits_by_digest_and_detects_truncation(
    spark, tmp_path
):
    def make_record(record_type: str, html: str, block: str) -> bytes:
        fields = (
            f"warc-type: {record_type}\r\nWARC-Payload-Digest:\r\n sha1:{digest(html)}"
        )
        header = f"WARC/1.0\r\n{fields}\r\nContent-Length: {len(block)}"
        return f"{header}\r\n\r\n{block}\r\n\r\n".encode()

    def write_and_read(filename: str, data: bytes):
        (tmp_path / filename).write_bytes(data)
        return warc.read_archives(
            table(spark, [(str(tmp_path / filename),)], "file string")
        )

    response = make_record("response", "known", "HTTP/1.1 200 OK\r\n\r\nknown")
    other_records = make_record("request", "", "GET") + make_record(
        "revisit", "known", ""
    )
    other_records += make_record("revisit", "gone", "")
    resolved = warc.resolve_revisits(
        write_and_read("whole.warc.gz", gzip.compress(other_records + response))
    )
    expected = [("response", b"known"), ("revisit", b"known"), ("revisit", None)]
    assert_same_rows(resolved.select("record_type", "payload"), expected)
    with pytest.raises(PythonException, match="cut short"):
        write_and_read("cut.warc", response[:-8]).collect()


def test_query_matches_brute_force(spark, tmp_path):
    bodies = [None, "", EDGE_CASE_TEXT, "a", EDGE_CASE_TEXT, "b", "a", "a"]
    pages = table(
        spark, [(n, None, html) for n, html in enumerate(bodies)][::-1], "pages"
    )
    payloads = [html or "" for html in bodies]
    expected = []
    for n, html in enumerate(payloads):
        type_and_ref = (
            ("response", None)
            if payloads.index(html) == n
            else ("revisit", payloads.index(html))
        )
        expected.append((n, len(html.encode()), digest(html), *type_and_ref))
    assert_same_rows(
        queries.archived_pages(spark, write_dataset(pages, tmp_path, "pages")), expected
    )
