import base64
import hashlib

import pytest
from pyspark.sql import functions as F

from pestlake.llm import queries, warc_archive
from pestlake.llm.warc_archive import (
    PAYLOADS,
    read_archive,
    build_response_records,
    write_archive,
)
from pestlake.sources.store import Store
from tests.llm.corpora import run_reference_sql, stored_rows, with_conflicting_columns

# Synthetic pages; one body mimics a WARC record and one URL attempts header injection.
PAGES = [
    (7, "http://a.example/é", "<p>same</p>"),
    (3, "http://b.example/", "<p>same</p>"),
    (9, None, "<p>same</p>"),
    (4, "http://c.example/\r\nWARC-Type: revisit", None),
    (5, "http://d.example/", ""),
    (6, "http://e.example/", "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n😀\x00"),
    (8, "http://f.example/", "long " * 500_000),
]


def pages(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return with_conflicting_columns(df)


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def parse_record(record):
    """Assert that a WARC record is well formed and return its header fields and content block."""
    header, body = bytes(record).split(b"\r\n\r\n", 1)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    assert version == "WARC/1.1" and len(fields) == len(lines)
    assert body[int(fields["Content-Length"]) :] == b"\r\n\r\n"
    return fields, body[:-4]


def test_round_trip_preserves_records_and_deduplicates_payloads(spark, tmp_path):
    records = build_response_records(pages(spark, PAGES))
    write_archive(records, str(tmp_path))
    restored = {
        row.page_id: row for row in read_archive(spark, str(tmp_path)).collect()
    }
    for record in records.collect():
        assert (
            restored[record.page_id].original
            == record.head + record.payload + b"\r\n\r\n"
        )
    assert Store(spark, str(tmp_path)).read(PAYLOADS).count() == 4
    assert {n: row.refers_to for n, row in restored.items() if row.refers_to} == {
        7: 3,
        9: 3,
        5: 4,
    }

    for page_id, _, html in PAGES:
        row, payload = restored[page_id], (html or "").encode()
        fields, block = parse_record(row.record)
        assert fields["WARC-Payload-Digest"] == f"sha1:{digest(payload)}"
        assert fields["WARC-Type"] == ("revisit" if row.refers_to else "response")
        assert block.split(b"\r\n\r\n", 1)[1] == (b"" if row.refers_to else payload)
        if row.refers_to:
            response_fields, _ = parse_record(restored[row.refers_to].record)
            assert fields["WARC-Refers-To"] == response_fields["WARC-Record-ID"]


def test_skewed_payload_is_restored_across_shards(spark, many_tasks, tmp_path):
    rows = [
        (n, f"http://a.example/{n}", "common" if n % 2 else "ab") for n in range(200)
    ]
    records = build_response_records(
        pages(spark, [*rows, rows[1], (None, None, "lost")])
    )
    write_archive(records, str(tmp_path), min_revisit_bytes=3, records_per_share=7)
    restored = (
        read_archive(spark, str(tmp_path))
        .select("page_id", "payload", "refers_to")
        .collect()
    )
    expected = [
        (n, html.encode(), 1 if n % 2 and n > 1 else None) for n, _, html in rows
    ]
    assert sorted(restored, key=lambda row: row.page_id) == [
        *expected[:2],
        *expected[1:],
    ]


def test_detects_corrupted_payload(spark, tmp_path):
    write_archive(build_response_records(pages(spark, PAGES[:2])), str(tmp_path))
    store = Store(spark, str(tmp_path))
    # Simulate corruption by overwriting the stored payload.
    store.replace(PAYLOADS, store.read(PAYLOADS).withColumn("payload", F.lit(b"other")))
    store.commit()
    with pytest.raises(Exception, match="damaged payload"):
        read_archive(spark, str(tmp_path)).collect()


def test_hash_collision_raises_without_committing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        warc_archive.F, "sha2", lambda payload, _: F.hex(F.length(payload))
    )
    records = build_response_records(pages(spark, [(1, "u", "one"), (2, "u", "two")]))
    with pytest.raises(warc_archive.DigestMismatchError):
        write_archive(records, str(tmp_path))
    assert Store(spark, str(tmp_path)).version == 0


def test_empty_archive_has_no_records(spark, tmp_path):
    write_archive(build_response_records(pages(spark, [])), str(tmp_path))
    assert read_archive(spark, str(tmp_path)).count() == 0


def test_query_returns_all_pages(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    first_page_ids = {}
    expected = []
    for row in sorted(stored_rows(data_dir, "pages"), key=lambda row: row["page_id"]):
        payload = (row["html"] or "").encode()
        type_and_ref = (
            ("revisit", first_page_ids[payload])
            if payload in first_page_ids
            else ("response", None)
        )
        first_page_ids.setdefault(payload, row["page_id"])
        expected.append((row["page_id"], len(payload), digest(payload), *type_and_ref))
    assert (
        sorted(map(tuple, queries.warc_round_trip(spark, data_dir).collect()))
        == expected
    )
    assert run_reference_sql(data_dir, "warc_round_trip") == expected
