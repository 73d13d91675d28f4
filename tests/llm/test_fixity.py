"""Tests for WARC round trips and fixity audits, using synthetic pages and simulated corruption."""

import gzip
import hashlib
import shutil
from datetime import datetime, timezone
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit, when

from reelmart.llm.fixity import audit_replicas, build_fixity_trees
from reelmart.llm.warc import hash_records, write_warc
from tests.llm.support import generate_text
from tests.support import assert_same_rows, make_df, collect_rows

NEW_YEAR = datetime(2026, 1, 1, tzinfo=timezone.utc)
PAGE_SCHEMA = "page_id long, url string, html string"
WARC_RECORDS = [
    b"WARC/1.0\r\nWARC-Record-ID: <r%02d>\r\nContent-Length: 42\r\n\r\n%s\r\n\r\n"
    % (n, b"x" * 42)
    for n in range(40)
]
RECORD_SIZE = len(WARC_RECORDS[0])


def build_replica_trees(spark, replica_dir, **files):
    (replica_dir / "sub dir").mkdir(parents=True)
    for name, records in files.items():
        (replica_dir / "sub dir" / f"{name}.warc").write_bytes(b"".join(records))
    return build_fixity_trees(
        hash_records(spark, str(replica_dir)), range_bytes=(256, 1024)
    )


def test_warc_round_trips_through_standard_gzip_reader(spark, tmp_path):
    large_page = (2, "http://b.invalid/é x\r\n", "é" * 5_000_000)
    pages = [(1, "http://a.invalid/?q=1", "<p>\r\n\r\n\0</p>")] * 2 + [
        (None, None, None),
        large_page,
    ]
    pages_df = (
        make_df(spark, pages, PAGE_SCHEMA).withColumn("member", lit(1)).coalesce(1)
    )
    write_warc(pages_df, str(tmp_path / "archive"), NEW_YEAR, records_per_file=3)
    files = sorted((tmp_path / "archive").glob("*.warc.gz"))
    remaining = b"".join(gzip.decompress(file.read_bytes()) for file in files)
    parsed_pages = []
    while remaining:
        header, remaining = remaining.split(b"\r\n\r\n", 1)
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        size = int(fields["Content-Length"])
        parsed_pages.append((fields["WARC-Target-URI"], remaining[:size].decode()))
        assert remaining[size : size + 4] == b"\r\n\r\n"
        assert fields["WARC-Date"] == "2026-01-01T00:00:00Z"
        remaining = remaining[size + 4 :]
    escaped_page = ("http://b.invalid/%C3%A9%20x%0D%0A", large_page[2])
    assert len(files) == 2 and parsed_pages == [pages[0][1:]] * 2 + [
        ("about:blank", ""),
        escaped_page,
    ]
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path / "archive"), NEW_YEAR)


@pytest.mark.parametrize("split_bytes", [2**26, 333, 50])
def test_hashes_every_byte_once_regardless_of_split_size(spark, tmp_path, split_bytes):
    gzip_members = [gzip.compress(record) for record in WARC_RECORDS]
    expected = []
    (tmp_path / "empty.warc").touch()
    for name, parts in {"a 100%.warc": WARC_RECORDS, "b.warc.gz": gzip_members}.items():
        (tmp_path / name).write_bytes(b"".join(parts))
        for n, (part, end) in enumerate(zip(parts, accumulate(map(len, parts)))):
            digest = hashlib.sha256(part).hexdigest()
            expected.append(
                (name, end - len(part), len(part), digest, f"<r{n:02d}>", None)
            )
    assert_same_rows(
        collect_rows(hash_records(spark, str(tmp_path), split_bytes=split_bytes)),
        expected,
    )


def test_audit_locates_each_corruption_type_by_majority_vote(spark, tmp_path):
    intact_files = {
        "flip": WARC_RECORDS,
        "cut": WARC_RECORDS,
        "gap": WARC_RECORDS,
        "more": WARC_RECORDS,
        "lost": WARC_RECORDS[:1],
    }
    corrupt_files = {
        "flip": [
            record.replace(b"x", b"y", n == 17) for n, record in enumerate(WARC_RECORDS)
        ],
        "cut": [*WARC_RECORDS[:38], WARC_RECORDS[38][:50]],
        "gap": [*WARC_RECORDS[:38], WARC_RECORDS[38][:-9], WARC_RECORDS[39]],
        "more": [*WARC_RECORDS, b"WARC/1.1\r\n\r\n"],
    }
    intact_df = build_replica_trees(spark, tmp_path / "good", **intact_files)
    trees = {
        "bad": build_replica_trees(spark, tmp_path / "bad", **corrupt_files),
        "good": intact_df,
        "also": intact_df,
    }
    findings_df = audit_replicas(trees)
    assert set(collect_rows(findings_df.select("replica", "repair_from"))) == {
        ("bad", "good")
    }
    assert_same_rows(
        collect_rows(findings_df.select("file", "offset", "record_id", "problem")),
        [
            ("sub dir/flip.warc", 17 * RECORD_SIZE, "<r17>", "altered"),
            ("sub dir/cut.warc", 38 * RECORD_SIZE, "<r38>", "altered"),
            ("sub dir/cut.warc", 39 * RECORD_SIZE, "<r39>", "missing"),
            ("sub dir/gap.warc", 38 * RECORD_SIZE, "<r38>", "altered"),
            ("sub dir/gap.warc", 39 * RECORD_SIZE, "<r39>", "moved"),
            ("sub dir/more.warc", 40 * RECORD_SIZE, None, "unexpected"),
            ("sub dir/lost.warc", 0, "<r00>", "missing"),
        ],
    )


def test_audit_skips_subtrees_with_matching_hashes(spark, as_if_large, tmp_path):
    intact_df = build_replica_trees(spark, tmp_path / "good", a=WARC_RECORDS)
    corrupt_df = build_replica_trees(
        spark, tmp_path / "bad", a=[*WARC_RECORDS[:39], WARC_RECORDS[39].upper()]
    )
    tampered_hash = when(col("level") == 0, "never equal").otherwise(col("sha256"))
    findings_df = audit_replicas(
        {"good": intact_df, "bad": corrupt_df.withColumn("sha256", tampered_hash)}
    )
    last_range = [
        ("bad", n * RECORD_SIZE)
        for n in range(40)
        if n * RECORD_SIZE // 256 == 39 * RECORD_SIZE // 256
    ]
    assert_same_rows(collect_rows(findings_df.select("replica", "offset")), last_range)


def test_audit_traces_on_disk_bit_flip_to_page(spark, tmp_path):
    pages_df = make_df(
        spark,
        [(n, f"http://a.invalid/{n}", generate_text(n)) for n in range(50)],
        PAGE_SCHEMA,
    )
    write_warc(pages_df.coalesce(1), str(tmp_path / "first"), NEW_YEAR)
    shutil.copytree(tmp_path / "first", tmp_path / "second")
    target_record = (
        hash_records(spark, str(tmp_path / "first")).filter("url like '%/31'").first()
    )
    data = bytearray((tmp_path / "second" / target_record.file).read_bytes())
    data[target_record.offset + 20] ^= 1
    (tmp_path / "second" / target_record.file).write_bytes(data)
    trees = {
        n: build_fixity_trees(hash_records(spark, str(tmp_path / n)))
        for n in ("first", "second")
    }
    findings = collect_rows(
        audit_replicas(trees).select("replica", "offset", "url", "problem")
    )
    assert findings == [
        ("second", target_record.offset, "http://a.invalid/31", "altered")
    ]


def test_audit_handles_empty_archives(spark, tmp_path):
    write_warc(make_df(spark, [], PAGE_SCHEMA), str(tmp_path / "none"), NEW_YEAR)
    empty_df = build_fixity_trees(
        hash_records(spark, str(tmp_path / "none")), range_bytes=(256, 1024)
    )
    assert audit_replicas({"one": empty_df, "other": empty_df}).isEmpty()
    populated_df = build_replica_trees(spark, tmp_path / "some", a=WARC_RECORDS[:2])
    findings_df = audit_replicas({"some": populated_df, "none": empty_df})
    assert (
        collect_rows(findings_df.select("replica", "problem"))
        == [("none", "missing")] * 2
    )
