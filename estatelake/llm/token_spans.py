"""Find the byte boundaries shared by two tokenizers from their reported token spans.

Spans cover whole characters. For tokens that end mid-character (partial multibyte characters or
byte fallback tokens), exact offsets are derived from their decoded byte lengths.
"""

import json
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from sentencepiece import sentencepiece_model_pb2

CODE_DTYPE = np.dtype("<i4")
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# Unicode White_Space characters, which byte-level tokenizers split on.
_WHITESPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Word characters other than digits, superscripts and fractions.
_LETTER = r"[^\W\d_\xb2-\xbe]"
# Full stop and commas used in CJK scripts that have no spaces between words.
_CJK_PUNCTUATION = "。、，"
# Safe split points: no token spans a word and the following space, line feed, full stop or comma.
SAFE_SPLIT_PATTERN = re.compile(
    rf"[^{_WHITESPACE}][ \n]|{_LETTER}[.,{_CJK_PUNCTUATION}]"
)
_PLAIN = rf"[^{_WHITESPACE}{_CJK_PUNCTUATION}]*+"
_NO_SPLIT = rf"(?:(?![ \n])[{_WHITESPACE}]++|[{_CJK_PUNCTUATION}](?<!{_LETTER}.))"
# Matches a segment ending at a safe split point or at the end of the text.
SEGMENT_PATTERN = re.compile(
    rf"(?!\Z)[{_WHITESPACE}]*+(?:{_LETTER}++(?=[.,])|[{_CJK_PUNCTUATION}]?+{_PLAIN}(?:{_NO_SPLIT}{_PLAIN})*+)"
)
TRAILING_WHITESPACE_PATTERN = re.compile(rf"[{_WHITESPACE}]\Z")
# Prepended to segments that need a preceding word to start at a safe split point.
DUMMY_PREFIX = " a"
SEGMENTS_PER_LINE = 32
# Limits memory usage, since raw tokenizer output takes hundreds of bytes per token.
CHARACTERS_PER_BATCH = 64 * 1024
MAX_CACHED_SEGMENTS = 750_000
MAX_CACHED_BYTES = 64 * 1024 * 1024


class Tokens(NamedTuple):
    """Token ids and their end byte offsets within a batch of concatenated lines."""

    ids: np.ndarray
    ends: np.ndarray


class ByteLevelTokenizer:
    """Wrapper for a byte-level `tokenizers` tokenizer, loaded from its JSON definition."""

    def __init__(self, tokenizer_json: bytes):
        disabled_options = dict.fromkeys(("post_processor", "truncation", "padding"))
        config = json.loads(tokenizer_json) | disabled_options
        self._tokenizer = tokenizers.Tokenizer.from_str(json.dumps(config))
        self._tokenizer.encode_special_tokens = True
        entries = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        char_to_byte = _byte_level_alphabet()
        self.vocabulary = pa.array(
            [
                (entry or "").translate(char_to_byte).encode("latin-1", "ignore")
                for entry in entries
            ]
        )
        pre_tokenizer = config["pre_tokenizer"] or {}
        self.keeps_sure_cuts = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and all(token["special"] for token in config["added_tokens"])
        )

    def encode(self, lines: Sequence[str]) -> Tokens:
        """Tokenize `lines`. Tokens that share a character all report that character's span."""
        encodings = self._tokenizer.encode_batch(lines, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(enc.ids for enc in encodings), np.int64)
        offsets = chain.from_iterable(
            chain.from_iterable(enc.offsets for enc in encodings)
        )
        line_starts = np.cumsum([0, *map(len, lines)])[:-1]
        starts, ends = np.fromiter(offsets, np.int64).reshape(-1, 2).T + np.repeat(
            line_starts, list(map(len, encodings))
        )
        data = np.frombuffer("".join(lines).encode() + b"\0", np.uint8)
        character_starts = np.flatnonzero(data & 0xC0 != 0x80)
        ends_mid_char = np.append(starts[1:], len(data))[: len(ids)] < ends
        return _refine_token_offsets(
            ids, character_starts[ends], ends_mid_char, self.vocabulary
        )


class SentencePieceTokenizer:
    """Wrapper for a serialized SentencePiece model that prepends a space to its input."""

    def __init__(self, model_bytes: bytes):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
        model_proto = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
        pieces = [entry.piece.replace(SPACE_MARK, " ") for entry in model_proto.pieces]
        self.vocabulary = pa.array(
            bytes.fromhex(piece[3:5]) if entry.type == entry.BYTE else piece.encode()
            for piece, entry in zip(pieces, model_proto.pieces)
        )
        normalizer = model_proto.normalizer_spec
        self.keeps_sure_cuts = normalizer.add_dummy_prefix and not (
            normalizer.precompiled_charsmap
            or normalizer.remove_extra_whitespaces
            or not model_proto.trainer_spec.byte_fallback
            or any(map(SAFE_SPLIT_PATTERN.search, pieces))
        )

    def encode(self, lines: Sequence[str]) -> Tokens:
        """Tokenize `lines` without their leading space.

        When a character is split into several pieces, the last piece reports its whole span.
        """
        spans, offset = [], 1
        for line in lines:
            pieces = self._processor.encode(line[1:], return_type="proto").pieces
            spans += [
                (piece.id, offset + piece.begin, offset + piece.end) for piece in pieces
            ]
            offset += len(line.encode())
        ids, starts, ends = (
            np.fromiter(chain.from_iterable(spans), np.int64).reshape(-1, 3).T
        )
        return _refine_token_offsets(ids, ends, starts == ends, self.vocabulary)


class Aligner:
    """Aligns texts by segment, caching results so that repeated words are tokenized only once.

    If either tokenizer does not guarantee safe split points, each text is a single segment.
    """

    def __init__(self, byte_level_json: bytes, sentencepiece_model: bytes):
        self._sides = ByteLevelTokenizer(byte_level_json), SentencePieceTokenizer(
            sentencepiece_model
        )
        self.splits_texts = all(tokenizer.keeps_sure_cuts for tokenizer in self._sides)
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    def align(self, texts: Iterable[str | None]) -> list[bytes]:
        """Encode each text as `CODE_DTYPE` codes: each group's A ids, then its B ids as `-1 - id`."""
        split = SEGMENT_PATTERN.findall if self.splits_texts else lambda text: [text]
        # `SPACE_MARK` decodes to a space, so a text containing it cannot round-trip.
        segmented = [
            split(f" {text}") if text and SPACE_MARK not in text else []
            for text in texts
        ]
        if (
            len(self._known) > MAX_CACHED_SEGMENTS
            or self._known_bytes > MAX_CACHED_BYTES
        ):
            self._known, self._known_bytes = {}, 0
        if uncached := set(chain.from_iterable(segmented)).difference(self._known):
            for lines in _batch_lines(self._lines(uncached)):
                self._learn(lines)
        codes_per_text = (
            list(map(self._known.__getitem__, segments)) for segments in segmented
        )
        return [b"".join(codes) if all(codes) else b"" for codes in codes_per_text]

    def _lines(self, segments: Iterable[str]) -> Iterator[list[str]]:
        """Pack segments into lines, separated by safe split points, to reduce tokenizer calls."""
        if not self.splits_texts:
            yield from ([segment] for segment in segments)
            return
        line = [DUMMY_PREFIX]
        for segment in segments:
            line += [segment] if segment[0] in " \n" else [DUMMY_PREFIX, segment]
            if len(line) >= SEGMENTS_PER_LINE or TRAILING_WHITESPACE_PATTERN.match(
                segment[-1]
            ):
                yield line
                line = [DUMMY_PREFIX]
        yield line

    def _learn(self, lines: list[list[str]]) -> None:
        """Cache each segment's codes, or empty bytes if either tokenizer fails to round-trip it."""
        segments = list(chain.from_iterable(lines))
        texts = list(map("".join, lines))
        data = "".join(texts).encode()
        bounds = np.cumsum([0, *(len(segment.encode()) for segment in segments)])
        a, b = (tokenizer.encode(texts) for tokenizer in self._sides)
        is_lossless = np.logical_and(
            *(
                _spells(data, bounds, x, tokenizer.vocabulary)
                for x, tokenizer in zip((a, b), self._sides)
            )
        )
        shared_ends = a.ends[np.isin(a.ends, b.ends, kind="table")]
        group_ids = np.searchsorted(shared_ends, np.append(a.ends, b.ends))
        codes = (
            np.append(a.ids, ~b.ids)[np.argsort(group_ids, kind="stable")]
            .astype(CODE_DTYPE)
            .tobytes()
        )
        offsets = CODE_DTYPE.itemsize * sum(
            np.searchsorted(x.ends, bounds, "right") for x in (a, b)
        )
        slices = map(
            slice, offsets.tolist(), np.where(is_lossless, offsets[1:], 0).tolist()
        )
        self._known.update(zip(segments, map(codes.__getitem__, slices)))
        self._known_bytes += len(data) + len(codes)


def _batch_lines(lines: Iterable[list[str]]) -> Iterator[list[list[str]]]:
    """Batch consecutive `lines`, ending each batch once it reaches `CHARACTERS_PER_BATCH`."""
    batch, num_chars = [], 0
    for line in lines:
        batch.append(line)
        if (num_chars := num_chars + sum(map(len, line))) >= CHARACTERS_PER_BATCH:
            yield batch
            batch, num_chars = [], 0
    if batch:
        yield batch


def _byte_level_alphabet() -> dict[int, int]:
    """Map code points from U+0100 onward to the space and non-printable bytes they represent."""
    unprintable = (
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    )
    return dict(enumerate(unprintable, start=256))


def _refine_token_offsets(
    ids: np.ndarray,
    span_ends: np.ndarray,
    ends_mid_char: np.ndarray,
    vocabulary: pa.Array,
) -> Tokens:
    """Correct the offsets of tokens ending mid-character, counting back from the character's end."""
    decoded_ends = np.cumsum(
        pc.binary_length(vocabulary.take(ids)).to_numpy(), dtype=np.int64
    )
    exact_idx = np.where(ends_mid_char, len(ids) - 1, np.arange(len(ids)))
    next_exact_idx = np.minimum.accumulate(exact_idx[::-1])[::-1]
    ends = span_ends[next_exact_idx] - (decoded_ends[next_exact_idx] - decoded_ends)
    return Tokens(ids, np.maximum.accumulate(np.maximum(ends, 1)))


def _spells(
    data: bytes, bounds: np.ndarray, tokens: Tokens, vocabulary: pa.Array
) -> np.ndarray:
    """Check whether each segment of `data` between `bounds` round-trips through whole tokens."""
    offsets = np.append(0, tokens.ends)
    source_bytes = pa.Array.from_buffers(
        pa.large_binary(),
        len(tokens.ids),
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
    mismatches = pc.not_equal(source_bytes, vocabulary.take(tokens.ids)).to_numpy(
        zero_copy_only=False
    )
    is_token_boundary = np.isin(bounds, offsets, kind="table")
    is_lossless = is_token_boundary[:-1] & is_token_boundary[1:]
    is_lossless[np.searchsorted(bounds[1:], tokens.ends[mismatches])] = False
    return is_lossless
