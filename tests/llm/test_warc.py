"""Test WARC archive round trips, format compliance, determinism and failure recovery."""

import base64
import gzip
import hashlib
import re
import zlib

import pytest

from slopewise.llm.warc import read_warc, write_warc
from slopewise.session import create_small_df
from tests.llm.corpus import prose
from tests.support import rows, stop_at

SCHEMA = "page_id long, url string, html string"
SMALL_SIZE_LIMITS = {"file_bytes": 3_000, "shard_bytes": 100_000}

# Synthetic pages, including a payload that mimics record headers and a header injection URL.
PAGES = [
    *(
        (n, f"https://site{n * 7 % 10}.example/{n % 4}", prose(n % 45, 80))
        for n in range(60)
    ),
    (-3, "https://ünï.example/雪", prose(44, 80)),
    (70, None, None),
    (71, "", ""),
    (None, "https://a.example", prose(0, 80)),
    (None, "https://b.example", "only under a null id"),
    (
        72,
        "https://c.example/\r\nWARC-Type: x",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n🎿",
    ),
    (73, "https://long.example", prose("long", 60_000)),
    *[(74, "https://twice.example", "repeated row")] * 2,
]


def digest(content):
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def files(archive_dir):
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


def members(content):
    """Yield each gzip member's headers and block, parsed independently of the code under test."""
    while content:
        decompressor = zlib.decompressobj(31)
        header, _, body = decompressor.decompress(content).partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and body.endswith(b"\r\n\r\n")
        yield dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode())), body[:-4]
        content = decompressor.unused_data


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archives") / "with space"
    pages_df = create_small_df(spark, PAGES, SCHEMA).selectExpr(
        "*", "1 AS key", "2 AS payload", "3 shard"
    )
    return (
        archive_dir,
        write_warc(pages_df, str(archive_dir), **SMALL_SIZE_LIMITS).collect(),
    )


def test_pages_round_trip_with_duplicates_as_revisits_of_lowest_id(spark, archive):
    expected, first_id_by_payload = [], {}
    for page_id, url, html in sorted(
        PAGES, key=lambda page: (page[0] is None, page[0] or 0)
    ):
        payload = (html or "").encode()
        url = url and url.replace("\r\n", "%0D%0A")
        type_and_payload = (
            ("revisit", None)
            if payload in first_id_by_payload
            else ("response", payload)
        )
        expected.append(
            (
                page_id,
                url,
                *type_and_payload,
                len(payload),
                digest(payload),
                first_id_by_payload.get(payload),
            )
        )
        first_id_by_payload.setdefault(payload, page_id)
    assert rows(read_warc(spark, str(archive[0])).drop("file")) == rows(expected)


def test_files_are_sorted_rolled_by_size_and_listed_in_manifest(archive):
    archive_dir, manifest = archive
    contents = files(archive_dir)
    assert {entry.file: (entry.n_bytes, entry.sha256) for entry in manifest} == {
        name: (len(data), hashlib.sha256(data).hexdigest())
        for name, data in contents.items()
    }
    assert len({entry.shard for entry in manifest}) > 1
    assert all(
        entry.n_bytes <= SMALL_SIZE_LIMITS["file_bytes"] or entry.n_records == 1
        for entry in manifest
    )
    assert not list(archive_dir.glob("*.open"))

    records = [record for content in contents.values() for record in members(content)]
    headers_by_id = {headers["WARC-Record-ID"]: headers for headers, _ in records}
    assert len(headers_by_id) == len(records) == len(PAGES) + len(contents)
    for headers, block in records:
        assert headers["WARC-Block-Digest"] == f"sha1:{digest(block)}"
        assert headers["Content-Length"] == str(len(block))
        if headers["WARC-Type"] == "revisit":
            original = headers_by_id[headers["WARC-Refers-To"]]
            assert original["WARC-Type"] == "response"
            assert original["WARC-Payload-Digest"] == headers["WARC-Payload-Digest"]
    urls = [headers.get("WARC-Target-URI", "") for headers, _ in records]
    urls = [url for url in urls if url.startswith("https")]
    assert urls == sorted(urls)


def test_failed_write_is_not_visible_and_retry_is_byte_identical(
    spark, archive, tmp_path
):
    pages_df = create_small_df(spark, PAGES[::-1], SCHEMA).repartition(5)
    with stop_at("manifest", after_writing=True):
        write_warc(pages_df, str(tmp_path), **SMALL_SIZE_LIMITS)
    next(tmp_path.glob("manifest/*/_SUCCESS")).unlink()
    with pytest.raises(FileNotFoundError):
        read_warc(spark, str(tmp_path))
    assert rows(write_warc(pages_df, str(tmp_path), **SMALL_SIZE_LIMITS)) == rows(
        archive[1]
    )
    assert files(tmp_path) == files(archive[0])
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))


def test_small_payloads_can_skip_deduplication_and_corruption_is_detected(
    spark, tmp_path
):
    pages = [(1, "u", "tiny"), (1, "u", "tiny"), (2, "v", "tiny")]
    pages += [(3, "w", "large"), (4, "x", "large")]
    write_warc(
        create_small_df(spark, pages, SCHEMA), str(tmp_path), min_revisit_bytes=5
    )
    revisits_df = read_warc(spark, str(tmp_path)).filter("record_type = 'revisit'")
    assert rows(revisits_df.select("page_id", "refers_to")) == [(4, 3)]

    # The file is corrupted on purpose.
    path = next(tmp_path.glob("*.warc.gz"))
    path.write_bytes(
        gzip.compress(gzip.decompress(path.read_bytes()).replace(b"tiny", b"tony"))
    )
    with pytest.raises(Exception, match="WARC-Block-Digest does not match"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert write_warc(create_small_df(spark, [], SCHEMA), str(tmp_path)).collect() == []
    assert read_warc(spark, str(tmp_path)).collect() == []
