"""Test that WARC archives round-trip exactly. The pages and corrupt archives are synthetic."""

import gzip
import io
import zlib
from datetime import UTC, datetime
from pathlib import Path

import pytest

from offerrank.llm import warc
from offerrank.llm.jobs import archived_pages
from offerrank.llm.warc_records import parse_records
from offerrank.sources.storage import create_small_dataframe
from tests.llm.corpus import (
    run_reference_sql,
    table,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, collect_records, collect_tuples

RECORD_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 5
PAGES = [
    *(
        (page_id, f"http://example.com/{page_id}", "é" * 50)
        for page_id in range(30, 0, -1)
    ),
    *((page_id, "http://example.com/short", "x" * 99) for page_id in (31, 32)),
    (33, None, None),
    (34, "", ""),
    (35, "http://example.com/é\r\nWARC-Type: revisit", RECORD_LIKE_PAYLOAD),
    (-36, "http://example.com/again", RECORD_LIKE_PAYLOAD),
    (37, "http://example.com/long", "<p>long</p>" * 900_000),
]
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\ncontent-length:  0\r\n\r\n\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI:\r\n\tdns:example.com\r\n"
    b"Content-Length: 4\r\n\r\n\xff\0\r\n\r\n\r\n",
]


def test_sample_pages_match_reference_sql(spark, sample_dir):
    assert_same_rows(
        archived_pages(spark, sample_dir),
        run_reference_sql(sample_dir, "page_revisits"),
    )


@pytest.mark.parametrize("pages", [PAGES, []], ids=["odd", "empty"])
def test_revisits_match_reference_sql(spark, at_scale, tmp_path, pages):
    data_dir = write_corpus(tmp_path, pages=pages)
    assert_same_rows(
        archived_pages(spark, data_dir), run_reference_sql(data_dir, "page_revisits")
    )


def test_rerun_into_same_directory_excludes_stale_pages(spark, tmp_path):
    for pages in (PAGES[:-1], PAGES[20:-2]):
        data_dir = write_corpus(tmp_path, pages=pages)
        assert_same_rows(
            archived_pages(spark, data_dir, f"{tmp_path}/out"),
            run_reference_sql(data_dir, "page_revisits"),
        )


def members(path: str) -> list[bytes]:
    decompressed = []
    remaining = Path(path).read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        decompressed.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    return decompressed


def test_normalisation_writes_one_gzip_member_per_record_and_preserves_bytes(
    spark, tmp_path
):
    rows = [*PAGES, PAGES[0], PAGES[29], (None, None, "é" * 50)]
    pages_df = add_conflicting_columns(table(spark, "pages", rows))
    timestamp = datetime(2020, 1, 2, tzinfo=UTC)
    archives_df = warc.write_archives(
        pages_df, f"{tmp_path}/streams", timestamp, archive_bytes=3_000
    )
    reports = collect_records(
        warc.normalise_archives(archives_df.union(archives_df), f"{tmp_path}/indexed")
    )
    assert len(reports) == archives_df.count() > 3 and sum(
        report["n_records"] for report in reports
    ) == len(rows)
    for report in reports:
        (source_bytes,), output_members = members(report["source"]), members(
            report["path"]
        )
        assert output_members == [
            record.as_bytes() for record in parse_records(io.BytesIO(source_bytes))
        ]
        assert b"".join(output_members) == source_bytes

    index_df = warc.read_index(spark, f"{tmp_path}/indexed")
    responses = collect_tuples(
        warc.read_records(index_df.where("record_type = 'response'")).select(
            "page_id", "payload", "date"
        )
    )
    payloads = {page_id: (html or "").encode() for page_id, _, html in rows}
    assert sorted((row[0] for row in responses), key=str) == [
        -36,
        1,
        1,
        31,
        32,
        33,
        34,
        37,
        None,
    ]
    assert all(
        row[1:] == (payloads[row[0]], "2020-01-02T00:00:00Z") for row in responses
    )
    assert warc.summarise_payloads(warc.read_records(index_df)).where(
        "payload_bytes IS NOT NULL"
    ).count() == len(rows)


def test_handles_third_party_and_corrupt_archives(spark, tmp_path):
    warc_bytes = b"".join(THIRD_PARTY_RECORDS)
    cases = {
        "one_stream": (gzip.compress(warc_bytes), 2, False),
        "already_split": (b"".join(map(gzip.compress, THIRD_PARTY_RECORDS)), 2, False),
        "no_records": (gzip.compress(b""), 0, False),
        "block_cut_off": (gzip.compress(warc_bytes[:-6]), 1, True),
        "header_cut_off": (gzip.compress(warc_bytes[:80]), 1, True),
        "stream_cut_off": (gzip.compress(warc_bytes)[:30], 0, True),
        "trailing_junk": (gzip.compress(warc_bytes + b"junk"), 2, True),
        "not_gzip": (warc_bytes, 0, True),
    }
    for name, (content, _, _) in cases.items():
        (tmp_path / name).write_bytes(content)
    archives_df = create_small_dataframe(
        spark, [(None,), *((str(tmp_path / name),) for name in cases)], "path string"
    )
    for _ in range(2):
        reports = collect_records(
            warc.normalise_archives(archives_df, f"{tmp_path}/indexed")
        )
        actual = {
            Path(report["source"]).name: (report["n_records"], bool(report["error"]))
            for report in reports
        }
        assert actual == {name: case[1:] for name, case in cases.items()}

    index_df = warc.read_index(spark, f"{tmp_path}/indexed").where(
        "url = 'dns:example.com'"
    )
    assert (
        collect_tuples(warc.read_records(index_df).select("page_id", "payload"))
        == [(None, b"\xff\0\r\n")] * 3
    )
