"""Encode and decode WARC records per the IIPC's "Zstandard compression for WARC files" spec.

An archive may start with a skippable frame containing an optionally compressed dictionary. All
other skippable frames are extensions and are ignored. Each remaining frame contains one record.
"""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO

import zstandard

FRAME_MAGIC = bytes.fromhex("28b52ffd")
DICTIONARY_FRAME_MAGIC = bytes.fromhex("5d2a4d18")
SKIPPABLE_MAGIC = re.compile(rb"[\x50-\x5f]\x2a\x4d\x18")
MAX_FRAME_HEADER_BYTES = 18
RUN_LENGTH_BLOCK = 1
SEARCH_BYTES = 64 * 1024

VERSIONS = ("WARC/1.0", "WARC/1.1")
MANDATORY_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
BLANK_LINE = b"\r\n\r\n"


class WarcFormatError(ValueError):
    """Raised when the input does not conform to the archive format."""


def read_archive(stream: BinaryIO, max_record_bytes: int) -> Iterator[dict]:
    """Stream records from a seekable archive one at a time, each with its frame's `offset`.

    Invalid frames and records are yielded with an `error` instead. After a corrupt frame, reading
    resumes at the next frame that can be found.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while magic := stream.read(4):
        try:
            if not SKIPPABLE_MAGIC.fullmatch(magic):
                frame = _read_frame(stream, offset, max_record_bytes)
                record = _decompress(decompressor, frame, max_record_bytes)
                yield {"offset": offset, **parse_record(record)}
            else:
                size = int.from_bytes(_read(stream, 4), "little")
                content = _read(stream, _check_size_limit(size, max_record_bytes))
                if magic == DICTIONARY_FRAME_MAGIC and offset == 0:
                    decompressor = _build_decompressor(content, max_record_bytes)
        except (WarcFormatError, zstandard.ZstdError) as exc:
            yield {"offset": offset, "error": f"broken frame: {exc}"}
            _seek_next_frame(stream, offset + 1)
        offset = stream.tell()


def parse_record(record: bytes) -> dict:
    """Parse a record into `headers` (lowercase keys), `http_head` and `payload`, or an `error`."""
    header_bytes, blank_line, body = record.partition(BLANK_LINE)
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    if (
        version not in VERSIONS
        or not blank_line
        or not all(":" in line for line in lines)
    ):
        return {"error": "not a WARC header"}
    fields = (line.split(":", 1) for line in lines)
    headers = {name.strip().lower(): value.strip(" \t") for name, value in fields}

    block = payload = body.removesuffix(BLANK_LINE)
    http_head = None
    if headers.get("content-type", "").startswith("application/http"):
        http_head, _, payload = block.partition(BLANK_LINE)
        http_head = http_head.decode("latin-1")
    if error := _first_validation_error(headers, body, block, payload):
        return {"headers": headers, "error": error}
    return {"headers": headers, "http_head": http_head, "payload": payload}


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting null headers and percent-encoding line breaks in values."""
    lines = [
        f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
        for name, value in {**headers, "Content-Length": len(block)}.items()
        if value is not None
    ]
    return (
        "\r\n".join([VERSIONS[-1], *lines]).encode() + BLANK_LINE + block + BLANK_LINE
    )


def start_archive(
    stream: BinaryIO, samples: Sequence[bytes], dictionary_bytes: int
) -> zstandard.ZstdCompressor:
    """Write a dictionary trained on `samples` and return the compressor to use for records.

    If there are too few samples to train on, the archive has no dictionary.
    """
    try:
        dictionary = zstandard.train_dictionary(
            dictionary_bytes, list(samples), k=256, d=8
        )
    except zstandard.ZstdError:
        return zstandard.ZstdCompressor(write_checksum=True)
    content = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    stream.write(DICTIONARY_FRAME_MAGIC + len(content).to_bytes(4, "little") + content)
    return zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)


def _first_validation_error(
    headers: dict[str, str], body: bytes, block: bytes, payload: bytes
) -> str | None:
    if missing := [name for name in MANDATORY_HEADERS if not headers.get(name)]:
        return f"no {missing[0]} header"
    if not body.endswith(BLANK_LINE):
        return "no blank line after the block"
    if headers["content-length"].lstrip("0") != str(len(block)).lstrip("0"):
        return f"content-length is {headers['content-length']} for a block of {len(block)} bytes"
    to_verify = {"warc-block-digest": block}
    is_partial = headers.keys() & {"warc-truncated", "warc-segment-number"}
    if headers["warc-type"] != "revisit" and not is_partial:
        to_verify["warc-payload-digest"] = payload
    mismatches = [
        name
        for name, data in to_verify.items()
        if _is_digest_mismatch(headers.get(name, ""), data)
    ]
    return f"wrong {mismatches[0]}" if mismatches else None


def _is_digest_mismatch(labelled_digest: str, data: bytes) -> bool:
    """Return whether a hex or Base32 digest fails to match `data`, ignoring unknown algorithms."""
    algorithm, _, expected = labelled_digest.lower().partition(":")
    if algorithm not in DIGEST_ALGORITHMS:
        return False
    digest = hashlib.new(algorithm, data).digest()
    if expected == digest.hex():
        return False
    return expected.rstrip("=") != base64.b32encode(digest).decode().lower().rstrip("=")


def _read_frame(stream: BinaryIO, offset: int, max_bytes: int) -> bytes:
    """Read the frame at `offset`, parsing its block headers to find where it ends."""
    stream.seek(offset)
    prefix = stream.read(MAX_FRAME_HEADER_BYTES)
    if not prefix.startswith(FRAME_MAGIC):
        raise WarcFormatError("unknown magic number")
    checksum_bytes = 4 if zstandard.get_frame_parameters(prefix).has_checksum else 0
    stream.seek(offset)
    frame = bytearray(_read(stream, zstandard.frame_header_size(prefix)))
    is_last = False
    while not is_last:
        block_header = _read(stream, 3)
        fields = int.from_bytes(block_header, "little")
        is_last = fields & 1
        block_type = fields >> 1 & 3
        block_size = fields >> 3
        frame += block_header + _read(
            stream, 1 if block_type == RUN_LENGTH_BLOCK else block_size
        )
        _check_size_limit(len(frame), max_bytes)
    return bytes(frame + _read(stream, checksum_bytes))


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    _check_size_limit(zstandard.frame_content_size(frame), max_bytes)
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _build_decompressor(content: bytes, max_bytes: int) -> zstandard.ZstdDecompressor:
    if content.startswith(FRAME_MAGIC):
        content = _decompress(zstandard.ZstdDecompressor(), content, max_bytes)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content))


def _seek_next_frame(stream: BinaryIO, offset: int) -> None:
    """Seek to the first frame magic number at or after `offset`, or to EOF if there is none."""
    while True:
        stream.seek(offset)
        chunk = stream.read(SEARCH_BYTES)
        if (magic_index := chunk.find(FRAME_MAGIC)) >= 0:
            stream.seek(offset + magic_index)
        if magic_index >= 0 or len(chunk) < SEARCH_BYTES:
            return
        offset += SEARCH_BYTES - len(FRAME_MAGIC)


def _read(stream: BinaryIO, size: int) -> bytes:
    if len(data := stream.read(size)) < size:
        raise WarcFormatError("the archive ends inside it")
    return data


def _check_size_limit(size: int, limit: int) -> int:
    if size > limit:
        raise WarcFormatError(f"more than the allowed {limit} bytes")
    return size
