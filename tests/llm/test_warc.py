"""Tests for writing and reading WARC archives. All pages are synthetic."""

import gzip
import io
from hashlib import sha256

import pytest
from pyspark.sql import datasource as ds

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, table
from tests.support import assert_same_rows, collect_tuples
from tillstar.llm.warc import read_archive_inventory, archive_pages, read_warc
from tillstar.llm.warc_records import encode_record, gzip_member, read_records
from tillstar.llm.warc_source import WarcReader

BLOCKS = {
    "warcinfo": b"",
    "response": b"HTTP/1.1 200 OK\r\n\r\nWARC/1.1\r\n\r\n" * 900,
    "request": b"GET",
}
RECORDS = [
    encode_record(
        {
            "WARC-Type": record_type,
            **({"WARC-Target-URI": record_type[:3]} if block else {}),
        },
        block,
    )
    for record_type, block in BLOCKS.items()
]
LAYOUTS = {
    "plain": b"".join(RECORDS),
    "members with lengths": b"".join(gzip_member(record, 1) for record in RECORDS),
    "members without": b"".join(map(gzip.compress, RECORDS)),
    "one member": gzip.compress(b"".join(RECORDS)),
}


def read_all_rows(reader):
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    return [row for batch in batches for row in batch.to_pylist()]


def test_archive_round_trip_deduplicates_payloads(spark, like_a_cluster, tmp_path):
    htmls = [
        *EDGE_CASE_TEXTS,
        "é" * 50,
        "a" * 99,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n" * 4,
    ]
    urls = [None, "http://a.org/x y\r\nWARC-Type: revisit", ""]
    rows = [(5 - n, urls[n % 3], html) for n, html in enumerate(htmls * 3)]
    rows += [rows[0], rows[-1], (None, None, "é" * 50)]
    archive_pages(
        corpus.with_conflicting_columns(table(spark, "pages", rows)),
        f"file://{tmp_path}/a b",
    )

    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = min(
            p for p, _, other in rows if p is not None and (other or "") == (html or "")
        )
        is_revisit = len(payload) >= 100 and page_id not in (original_id, None)
        type_and_ref = ("revisit", original_id) if is_revisit else ("response", None)
        expected.append(
            (page_id, len(payload), sha256(payload).hexdigest(), *type_and_ref)
        )
    assert_same_rows(
        collect_tuples(read_archive_inventory(spark, f"{tmp_path}/a b")), expected
    )
    archive_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*/*.warc.gz")
    )
    assert archive_bytes.count(EDGE_CASE_TEXTS[-1].encode()) == 1


def test_header_predicate_pushdown_skips_corrupt_payload(spark, tmp_path):
    noise = b"".join(sha256(b"%d" % n).hexdigest().encode() for n in range(3000))
    # Deliberately corrupt this gzip member well past its headers.
    member = gzip_member(encode_record({"WARC-Type": "resource"}, noise), 6)
    (tmp_path / "a.warc.gz").write_bytes(
        member[:20_000].ljust(len(member), b"\xff") + LAYOUTS["members with lengths"]
    )
    filtered_df = read_warc(spark, str(tmp_path)).filter(
        "record_type != 'resource' AND content_length < 9"
    )
    assert collect_tuples(filtered_df, "record_type", "payload") == [
        ("warcinfo", b""),
        ("request", b"GET"),
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("wanted", [set(BLOCKS), {"request"}])
def test_reads_records_with_and_without_skipping_blocks(layout, wanted):
    records = read_records(io.BufferedReader(io.BytesIO(LAYOUTS[layout])))
    actual = {
        h["warc-type"]: read_block()
        for h, read_block in records
        if h["warc-type"] in wanted
    }
    assert actual == {record_type: BLOCKS[record_type] for record_type in wanted}


@pytest.mark.parametrize(
    "damaged",
    [
        b"no archive",
        b"WARC/1.1\r\nA: b\r\n\r\n",
        RECORDS[1][:99],
        gzip_member(RECORDS[1], 1)[:150],
    ],
)
def test_read_raises_on_malformed_archive(damaged):
    with pytest.raises(ValueError):
        for _, read_block in read_records(io.BufferedReader(io.BytesIO(damaged))):
            read_block()


@pytest.mark.parametrize(
    "pack", [bytes, gzip.compress, lambda record: gzip_member(record, 0)]
)
def test_read_raises_when_skipped_record_is_truncated(pack):
    # Deliberately truncate the archive.
    archive = pack(RECORDS[1])[:-20]
    with pytest.raises(ValueError, match="ends inside"):
        list(read_records(io.BufferedReader(io.BytesIO(archive))))


def test_read_raises_on_payload_checksum_mismatch():
    # Deliberately corrupt the payload inside an uncompressed gzip member.
    for padding in range(0, 40, 4):
        member = gzip_member(encode_record({}, b"sound" + b"a" * (16_290 + padding)), 0)
        records = read_records(
            io.BufferedReader(io.BytesIO(member.replace(b"sound", b"wrong")))
        )
        with pytest.raises(ValueError, match="corrupt"):
            next(records)[1]()


def test_repeated_header_preserves_both_values():
    record = RECORDS[2].replace(
        b"\r\n", b"\r\nWARC-Protocol: h2\r\nWARC-Protocol: tls/1.3\r\n", 1
    )
    headers, _ = next(read_records(io.BufferedReader(io.BytesIO(record))))
    assert headers["warc-protocol"] == "h2, tls/1.3"


@pytest.mark.parametrize(
    ("condition", "expected"),
    [
        (ds.EqualTo(("record_type",), "request"), ["request"]),
        (ds.Not(ds.EqualTo(("target_uri",), "req")), ["response"]),
        (ds.IsNull(("target_uri",)), ["warcinfo"]),
        (ds.In(("target_uri",), ("res", None)), ["response"]),
        (ds.Not(ds.In(("target_uri",), ("res", None))), []),
        (ds.StringStartsWith(("record_type",), "re"), ["response", "request"]),
        (ds.GreaterThan(("content_length",), 3), ["response"]),
    ],
)
def test_pushed_predicates_follow_sql_semantics(tmp_path, condition, expected):
    (tmp_path / "a.warc").write_bytes(LAYOUTS["plain"])
    reader = WarcReader({"path": str(tmp_path)})
    payload_filter = ds.IsNotNull(("payload",))
    assert list(reader.pushFilters([condition, payload_filter])) == [payload_filter]
    assert [row["record_type"] for row in read_all_rows(reader)] == expected


def test_packs_small_files_into_partitions_and_skips_uncommitted_files(tmp_path):
    for name in ["1.warc", "2.warc", "3.warc", ".4.warc", "_SUCCESS"]:
        (tmp_path / name).write_bytes(RECORDS[2])
    reader = WarcReader(
        {"path": str(tmp_path), "partitionBytes": str(2 * len(RECORDS[2]))}
    )
    assert [len(partition.value) for partition in reader.partitions()] == [2, 1]
    assert len(read_all_rows(reader)) == 3
