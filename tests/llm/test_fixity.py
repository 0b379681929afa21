"""Tests for WARC archives and fixity audits, using synthetic archives and simulated corruption."""

import gzip
import random

import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm.batches import lengths_to_offsets
from tallyhouse.llm.fixity import MerkleForest, audit_replica
from tallyhouse.llm.tables import SCHEMAS
from tallyhouse.llm.warc import ARCHIVE_PATTERN, pack_archives, read_records, iter_spans
from tallyhouse.storage.files import read_files, write_files
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, make_df


def make_warc_record(record_id: int) -> bytes:
    block = random.Random(record_id).randbytes(3000)
    return (
        b"WARC/1.0\r\nWARC-Record-ID: r%04d\r\ncontent-length: 3000\r\n\r\n%b\r\n\r\n"
        % (record_id, block)
    )


RECORDS = [make_warc_record(record_id) for record_id in range(800)]
RECORD_SIZE = len(RECORDS[0])


def corrupt_bytes(content: bytes, *offsets: int) -> bytes:
    corrupted = bytearray(content)
    for offset in offsets:
        corrupted[offset] ^= 1
    return bytes(corrupted)


def build_forest(spark, archives, output_dir=None) -> MerkleForest:
    df = make_df(spark, "name string, content binary", archives)
    return MerkleForest.build(
        with_conflicting_columns(df, "archive", "digest", "offset"), output_dir
    )


def test_pages_round_trip_through_warc_files(spark, tmp_path):
    embedded_warc = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    rows = [(n, f"http://example.org/{n}", generate_text(n, 400)) for n in range(60)]
    edge_cases = [
        (None, None, None),
        (1, "a\r\nb", embedded_warc),
        (1, "a\r\nb", embedded_warc),
        (2, "long", generate_text(0, 100_000)),
    ]
    pages = with_conflicting_columns(
        make_df(spark, SCHEMAS["pages"], rows + edge_cases), "record"
    ).coalesce(2)
    assert (
        write_files(
            pack_archives(pages, "2024-01-31T00:00:00Z", archive_bytes=20_000),
            str(tmp_path),
        )
        > 4
    )

    expected = [row[1:] for row in [*rows, edge_cases[3]]] + [
        ("about:blank", ""),
        *[("a%0D%0Ab", embedded_warc)] * 2,
    ]
    records = read_records(read_files(spark, str(tmp_path), ARCHIVE_PATTERN))
    assert_same_rows(records.selectExpr("url", "string(block)"), expected)
    for file in tmp_path.iterdir():
        assert gzip.decompress(file.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: resource\r\n"
        )


@pytest.mark.parametrize("compressed", [False, True])
def test_bit_flip_does_not_affect_other_records(compressed):
    records = [
        gzip.compress(record) if compressed else record for record in RECORDS[:3]
    ]
    bounds = lengths_to_offsets(list(map(len, records))).tolist()
    for offset in range(bounds[1], bounds[2]):
        spans = list(iter_spans(corrupt_bytes(b"".join(records), offset), compressed))
        assert [span.start for span in spans] + [spans[-1].stop] == bounds
        assert spans[2].fields[b"warc-record-id"] == "r0002"


def test_audit_locates_each_corruption_type(spark, tmp_path):
    full_archive = b"".join(RECORDS)
    small_archive = b"".join(RECORDS[:3])
    trusted = [
        (name, small_archive)
        for name in ("same", "same", "gone", "cut", "grown", "shifted", None)
    ]
    build_forest(
        spark, [*trusted, ("rotten", full_archive), ("empty", None)], str(tmp_path)
    )
    replica = [
        ("same", small_archive),
        ("empty", b""),
        ("stray", small_archive),
        ("cut", small_archive[: RECORD_SIZE + 9]),
        ("grown", small_archive + b"junk"),
        ("shifted", RECORDS[0] + RECORDS[2]),
        ("rotten", corrupt_bytes(full_archive, 2, 700 * RECORD_SIZE + 99)),
    ]
    report = audit_replica(
        MerkleForest.load(spark, str(tmp_path)), build_forest(spark, replica)
    )
    expected = [
        ("same", "intact", None, None),
        ("empty", "intact", None, None),
        ("gone", "missing_archive", None, None),
        ("stray", "unexpected_archive", None, None),
        ("cut", "damaged", RECORD_SIZE, "r0001"),
        ("cut", "missing", 2 * RECORD_SIZE, "r0002"),
        ("grown", "unexpected", 3 * RECORD_SIZE, None),
        ("shifted", "missing", RECORD_SIZE, "r0001"),
        ("shifted", "moved", 2 * RECORD_SIZE, "r0002"),
        ("rotten", "damaged", 0, "r0000"),
        ("rotten", "damaged", 700 * RECORD_SIZE, "r0700"),
    ]
    assert_same_rows(
        report.select("archive", "status", "offset", "record_id"), expected
    )


def test_audit_skips_matching_merkle_subtrees(spark):
    archive = b"".join(RECORDS)
    trusted = build_forest(spark, [("a", archive)])
    replica = build_forest(
        spark, [("a", corrupt_bytes(archive, 700 * RECORD_SIZE + 99))]
    )
    tampered_replica = MerkleForest(
        replica.leaves.withColumn("digest", lit("forged")), replica.nodes
    )
    subtree_offsets = [
        (n * RECORD_SIZE,)
        for n in range(800)
        if n * RECORD_SIZE >> 16 == 700 * RECORD_SIZE >> 16
    ]
    assert_same_rows(
        audit_replica(trusted, tampered_replica).select("offset"), subtree_offsets
    )
