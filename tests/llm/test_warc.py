import base64
import hashlib
import io

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from estatelake.llm.warc import read_archives, resolve_revisits, write_archives
from estatelake.llm.warc_format import DICTIONARY_FRAME_MAGIC, read_archive
from tests.llm.corpus import sort_rows, generate_text
from tests.support import make_df, collect_sorted_tuples

# All records and corruption cases in this module are synthetic.
PAGES_SCHEMA = "page_id bigint, url string, html string, digest string, payload string"
BODIES = [
    f"<html><body>{generate_text(n, 60)}</body></html>".encode() for n in range(200)
]
compress = zstandard.ZstdCompressor(write_checksum=True).compress


def make_warc_record(body, extra_headers=b""):
    return (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:test>\r\n"
        b"WARC-Date: 2024-01-01T00:00:00Z\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n"
    ) % (extra_headers, len(body), body)


def make_skippable_frame(magic, content):
    return magic + len(content).to_bytes(4, "little") + content


def read_payloads_or_errors(archive, max_record_bytes=2**20):
    records = read_archive(io.BytesIO(archive), max_record_bytes)
    return [record.get("error") or record["payload"] for record in records]


@pytest.mark.parametrize("pack", [bytes, compress])
def test_loads_leading_dictionary_and_skips_extension_frames(pack):
    dictionary = zstandard.train_dictionary(
        4096, [make_warc_record(body) for body in BODIES], k=64, d=8
    )
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    bodies = [*BODIES[:3], b"", b"\r\n\r\n", b"x" * 500_000]
    frames = [compressor.compress(make_warc_record(body)) for body in bodies]
    frames.insert(2, make_skippable_frame(bytes.fromhex("502a4d18"), b"an index"))
    dictionary_frame = make_skippable_frame(
        DICTIONARY_FRAME_MAGIC, pack(dictionary.as_bytes())
    )
    assert read_payloads_or_errors(dictionary_frame + b"".join(frames)) == bodies
    assert "broken frame" in read_payloads_or_errors(frames[0])[0]


@pytest.mark.parametrize(
    "frame, error",
    [
        (
            compress(make_warc_record(b"abc").replace(b"WARC/1.0", b"HTTP/1.1")),
            "not a WARC header",
        ),
        (
            compress(make_warc_record(b"abc").replace(b"WARC-Date", b"Date")),
            "no warc-date header",
        ),
        (
            compress(make_warc_record(b"abc").replace(b"Length: 3", b"Length: 4")),
            "content-length is 4",
        ),
        (compress(make_warc_record(b"abc") * 2), "content-length is 3"),
        (compress(make_warc_record(b"abc")[:-2]), "no blank line"),
        (
            compress(make_warc_record(b"abc", b"WARC-Block-Digest: sha1:AAAA\r\n")),
            "wrong warc-block-digest",
        ),
        (compress(make_warc_record(b"abc"))[:-4] + bytes(4), "checksum"),
        (compress(make_warc_record(BODIES[0]))[:40], "broken frame"),
        (compress(make_warc_record(bytes(2**21))), "more than the allowed"),
        (b"junk" * 40_000, "unknown magic"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_and_reads_adjacent_records(frame, error):
    first, actual_error, last = read_payloads_or_errors(
        compress(make_warc_record(b"first"))
        + frame
        + compress(make_warc_record(b"last"))
    )
    assert (first, last) == (b"first", b"last") and error in actual_error


def test_supports_folded_headers_and_base32_digests():
    digest = base64.b32encode(hashlib.sha1(b"abc").digest())
    folded_header = b"WARC-Block-Digest:\r\n sha1:%b\r\n" % digest
    assert read_payloads_or_errors(
        compress(make_warc_record(b"abc", folded_header))
    ) == [b"abc"]


@settings(deadline=None)
@given(st.integers(0, 1200), st.integers(0, 30), st.binary(max_size=9))
def test_corruption_never_raises_or_yields_wrong_payload(
    offset, num_removed, inserted_bytes
):
    archive = b"".join(compress(make_warc_record(body)) for body in BODIES[:4])
    results = read_payloads_or_errors(
        archive[:offset] + inserted_bytes + archive[offset + num_removed :]
    )
    payloads = [result for result in results if isinstance(result, bytes)]
    assert set(payloads) <= set(BODIES[:4]) and len(payloads) >= 2


def test_pages_round_trip_through_archives(spark, tmp_path, without_broadcast):
    pages = [(n, f"/{n}", body.decode()) for n, body in enumerate(BODIES)]
    pages += [(1000 + n, "/copy", BODIES[7].decode()) for n in range(100)]
    pages += [
        (300, None, None),
        (301, "/a\r\nb", ""),
        (302, "/", "é" * 49),
        (303, "/", "é" * 49),
    ]
    pages += [(305, "/", "é" * 50), *[(304, "/", "é" * 50)] * 2, (None, "/", "é" * 50)]
    pages += [(306, "/", "\r\n\r\nWARC/1.1\r\n" * 100_000)]
    original_ids = {**dict.fromkeys(range(1000, 1100), 7), 305: 304, None: 304}
    archive_dir = tmp_path / "my archives"
    write_archives(make_df(spark, PAGES_SCHEMA, pages), str(archive_dir))

    expected = sort_rows(
        (n, (html or "").encode(), original_ids.get(n), None) for n, _, html in pages
    )
    resolved_df = resolve_revisits(read_archives(spark, str(archive_dir)))
    assert (
        collect_sorted_tuples(resolved_df, "page_id", "payload", "refers_to", "error")
        == expected
    )
    assert any(
        f.read_bytes().startswith(DICTIONARY_FRAME_MAGIC)
        for f in archive_dir.glob("*.zst")
    )
    with pytest.raises(FileExistsError):
        write_archives(make_df(spark, PAGES_SCHEMA, pages), str(archive_dir))


def test_revisit_of_rejected_record_reports_error(spark, tmp_path):
    write_archives(
        make_df(spark, PAGES_SCHEMA, [(n, "/", "x" * 9_000) for n in (1, 2)]),
        str(tmp_path),
    )
    resolved_df = resolve_revisits(
        read_archives(spark, str(tmp_path), max_record_bytes=5_000)
    )
    (_, size_error), (page_id, revisit_error) = collect_sorted_tuples(
        resolved_df, "page_id", "error"
    )
    assert (
        "more than the allowed" in size_error
        and page_id == 2
        and "is missing" in revisit_error
    )


def test_empty_input_round_trips(spark, tmp_path):
    write_archives(make_df(spark, PAGES_SCHEMA, []), str(tmp_path))
    assert resolve_revisits(read_archives(spark, str(tmp_path))).count() == 0
