import gzip
import hashlib
import random
from datetime import UTC, datetime

import pytest

from barloom.llm.queries import warc_round_trip
from barloom.llm.warc_reader import read_warc
from barloom.llm.warc_writer import write_warc
from tests.llm.corpora import with_text_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def record(block, length=None, note=b""):
    size = len(block) if length is None else length
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\nNote: %b\r\ncontent-length: %d\r\n\r\n%b\r\n\r\n"
        % (note, size, block)
    )


def read_records_sequentially(data):
    """Parse WARC records sequentially, yielding each record's header fields and content block."""
    while data:
        header, _, rest = data.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        size = int(fields["Content-Length"])
        assert (
            header.startswith(b"WARC/1.1\r\n") and rest[size : size + 4] == b"\r\n\r\n"
        )
        yield fields, rest[:size]
        data = rest[size + 4 :]


@pytest.mark.parametrize("range_bytes", [997, 50_000, 1 << 24])
def test_records_embedded_in_payloads_are_ignored(spark, tmp_path, range_bytes):
    rng = random.Random(0)
    # Adversarial payloads: nested archives, and a header whose content length ends at the next real record boundary.
    adversarial_payloads = [
        record(b"inner") * 80,
        record(b"rejoins")[:-4],
        record(b"", 10**12),
        b"WARC/1.1\r\n" * 300,
        b"",
    ]
    blocks = [
        rng.choice([*adversarial_payloads, rng.randbytes(700)]) for _ in range(60)
    ]
    warc_dir = tmp_path / "with space"
    warc_dir.mkdir()
    (warc_dir / "a.warc").write_bytes(b"".join(map(record, blocks[:50])))
    (warc_dir / "b.warc").write_bytes(
        record(blocks[50], note=b"x" * 200_000) + b"".join(map(record, blocks[51:]))
    )
    (warc_dir / "empty.warc").touch()
    rows = (
        read_warc(spark, str(warc_dir), range_bytes).orderBy("path", "offset").collect()
    )
    assert [(row.record_type, bytes(row.payload)) for row in rows] == [
        ("resource", block) for block in blocks
    ]


def test_gzip_members_embedded_in_payloads_are_ignored(spark, tmp_path):
    # Compression level 0 stores the nested archive verbatim, so each of its gzip members looks like a record.
    blocks = [
        gzip.compress(record(b"inner")) * 30,
        b"\x1f\x8b\x08" * 9,
        random.Random(0).randbytes(70_000),
        b"",
    ] * 2
    members = [
        gzip.compress(record(block), 9 * (i > 3)) for i, block in enumerate(blocks)
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members) + members[0][:-9])
    rows = read_warc(spark, str(tmp_path), 48_000).orderBy("offset").collect()
    assert [row.payload for row in rows] == [*blocks, None]


def test_corrupt_records_are_reported_as_unreadable(spark, tmp_path):
    # Deliberately corrupt input: an invalid record terminator and a truncated final record.
    records = [
        record(b"one"),
        record(b"two")[:-1] + b"?",
        record(b"three"),
        record(record(b"quoted") * 9)[:-30],
    ]
    (tmp_path / "damaged.warc").write_bytes(b"".join(records))
    rows = read_warc(spark, str(tmp_path), 300).orderBy("offset").collect()
    assert [row.length for row in rows] == list(map(len, records))
    assert [row.record_type for row in rows] == ["resource", "unreadable"] * 2


def test_written_archives_can_be_read_sequentially(spark, tmp_path):
    rows = [(2, "http://a.test/x y\r\nEvil: 1", "é" * 50), (1, None, "é" * 50)]
    write_warc(
        spark.createDataFrame(rows, PAGES_SCHEMA).coalesce(1),
        str(tmp_path / "out"),
        datetime(2024, 5, 6, tzinfo=UTC),
    )
    (archive,) = (tmp_path / "out").glob("part-*")
    (revisit, revisit_block), (response, response_block) = read_records_sequentially(
        archive.read_bytes()
    )
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert revisit["WARC-Target-URI"] == "http://a.test/x%20y%0D%0AEvil:%201"
    assert response["WARC-Target-URI"] == "about:blank"
    assert response["WARC-Date"] == "2024-05-06T00:00:00Z"
    assert response_block == revisit_block + ("é" * 50).encode()


def test_round_trip_of_edge_case_pages(spark, tmp_path):
    duplicate_html = "é" * 50
    short_html = "x" * 99
    nested_warc = record(b"inner").decode() * 3
    cases = [
        *(
            (5, duplicate_html, 3),
            (3, duplicate_html, None),
            (3, duplicate_html, None),
            (9, duplicate_html, 3),
            (None, duplicate_html, 3),
        ),
        *(
            (10, short_html, None),
            (11, short_html, None),
            (12, None, None),
            (13, "", None),
        ),
        *(
            (14, nested_warc, None),
            (15, nested_warc, 14),
            (16, "\r\n\r\n\0😀\r", None),
            (17, "long " * 4_000_000, None),
        ),
    ]
    pages_df = spark.createDataFrame(
        [(page_id, None, html) for page_id, html, _ in cases], PAGES_SCHEMA
    )
    with_text_columns(pages_df, "digest", "payload", "block").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    expected = [
        (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            "revisit" if original_id else "response",
            original_id,
        )
        for page_id, html, original_id in cases
        for payload in [(html or "").encode()]
    ]
    assert sorted(
        map(tuple, warc_round_trip(spark, str(tmp_path)).collect()), key=str
    ) == sorted(expected, key=str)
