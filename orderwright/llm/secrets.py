"""Find credentials in documents, also inside URL, Unicode, base64 and compressed layers.

A worklist holds the layers of a text still to be scanned. Scanning a layer adds those it wraps;
every character of a layer knows which part of the original text it came from.
"""

from __future__ import annotations

import base64
import binascii
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwright.llm.tables import read_table

# Kinds in report order: pattern, and the least length of its value.
KINDS = {
    "assign": (re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 6),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}
# A text that unpacks to more than this (a decompression bomb) gets a span of kind "bomb" there.
MOST_UNPACKED = 256 << 20

_ESCAPES = re.compile(r"%[0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}")
_HEX = frozenset("0123456789abcdefABCDEF")
_BYTES = 0x10FE00
_UNITS = re.compile("[\U0010FE80-\U0010FEFF]+|[\ud800-\udfff]+")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
# A further line of wrapped base64; a quote or a tag may follow the last one.
_NEXT_LINE = re.compile(r"\r?\n[ \t]*([A-Za-z0-9+/_-]+={0,2}|={1,2})")
_BINARY = re.compile(r"[\x00-\x08\x0e-\x1f\x7f]")
_URL_SAFE = str.maketrans("-_", "+/")


@dataclass
class Layer:
    """Decoded text with the original span of each character; ``path`` names the wrappings."""

    text: str
    starts: list[int] | range
    ends: list[int] | range
    path: str = ""
    outer: Layer | None = None

    def span(self, start: int, end: int) -> tuple[int, int]:
        return min(self.starts[start:end]), max(self.ends[start:end])

    def repeats(self) -> bool:
        """Whether this text already occurred on the way here, so that unwrapping goes in a circle."""
        outer = self.outer
        while outer and outer.text != self.text:
            outer = outer.outer
        return outer is not None


def _unescape(layer: Layer) -> Layer | None:
    """The same text with its URL and Unicode escapes decoded in place, however deeply they are nested.

    Each character is appended to the result. Where that completes an escape, the escaped character takes its place,
    which may in turn complete another one. So the time grows with the text, not with its levels.
    """
    first = _ESCAPES.search(layer.text)
    if not first:
        return None
    done = first.start()
    text, starts, ends = list(layer.text[:done]), [*layer.starts[:done]], [*layer.ends[:done]]
    for char, start, end in zip(layer.text[done:], layer.starts[done:], layer.ends[done:]):
        while char in _HEX:
            if text[-2:-1] == ["%"]:
                length = 2
            elif text[-3:-1] == ["\\", "x"]:
                length = 3
            elif text[-5:-3] == ["\\", "u"]:
                length = 5
            else:
                break
            digits = "".join(text[-3:] if length == 5 else text[-1:]) + char
            if not _HEX.issuperset(digits):
                break
            code = int(digits, 16)
            # Bytes beyond ASCII wait in a private range until all bytes of their character are there.
            char = chr(code if length == 5 or code < 128 else _BYTES + code)
            start, end = min(start, *starts[-length:]), max(end, *ends[-length:])
            del text[-length:], starts[-length:], ends[-length:]
        text.append(char)
        starts.append(start)
        ends.append(end)
    return _join_units("".join(text), starts, ends, layer)


def _join_units(text: str, starts: list[int], ends: list[int], layer: Layer) -> Layer:
    """Put characters together that were escaped as several bytes or as a surrogate pair."""
    parts, new_starts, new_ends, done = [], [], [], 0
    for m in _UNITS.finditer(text):
        a, b = m.span()
        if ord(m[0][0]) > _BYTES:
            plain = bytes(ord(c) - _BYTES for c in m[0]).decode(errors="replace")
        else:
            plain = m[0].encode("utf-16-be", "surrogatepass").decode("utf-16-be", "replace")
        parts += [text[done:a], plain]
        new_starts += starts[done:a] + [min(starts[a:b])] * len(plain)
        new_ends += ends[done:a] + [max(ends[a:b])] * len(plain)
        done = b
    return Layer("".join(parts) + text[done:], new_starts + starts[done:], new_ends + ends[done:],
                 layer.path + "escape/", layer)


def _unpack(data: bytes, room: int) -> tuple[bytes, str]:
    """Undo nested compression; raises OverflowError beyond ``room`` bytes."""
    seen, path = set(), ""
    while data not in seen:
        seen.add(data)
        try:
            if data[:4] == b"\x28\xb5\x2f\xfd":
                with zstandard.ZstdDecompressor().stream_reader(data) as reader:
                    data = reader.read(room + 1)
            elif data[:2] == b"\x1f\x8b" or data[:1] == b"\x78" and int.from_bytes(data[:2], "big") % 31 == 0:
                data = zlib.decompressobj(47).decompress(data, room + 1)
            else:
                break
        except (zlib.error, zstandard.ZstdError):
            break
        room -= len(data)
        if room < 0:
            raise OverflowError
        path += "compressed/"
    return data, path


def _wrapped_lines(text: str, first: re.Match) -> list[tuple[int, int]]:
    """Places of the lines of base64 that ``first`` begins: all are equally wide, the last may be shorter."""
    lines, width = [first.span()], len(first[0])
    while text[lines[-1][1] - 1] != "=" and lines[-1][1] - lines[-1][0] == width:
        following = _NEXT_LINE.match(text, lines[-1][1])
        if not following or len(following[1]) > width:
            break
        lines.append(following.span(1))
    return lines


def _decode(layer: Layer, lines: list[tuple[int, int]], room: int) -> tuple[Layer, int] | None:
    """The text that these lines of base64 wrap, and its size in bytes; None where they wrap no text."""
    body = "".join(layer.text[a:b] for a, b in lines).rstrip("=").translate(_URL_SAFE)
    body = body[:len(body) - (len(body) % 4 == 1)]
    try:
        data, path = _unpack(base64.b64decode(body + "=" * (-len(body) % 4)), room)
        plain = data.decode()
    except (binascii.Error, UnicodeDecodeError):
        return None
    if not plain or _BINARY.search(plain):
        return None
    if path or len(plain) != len(data):
        units = [layer.span(lines[0][0], lines[-1][1])] * len(plain)
    else:  # three characters come from four
        at = [i for a, b in lines for i in range(a, b)]
        units = [layer.span(at[i], at[min(i + 4, len(at)) - 1] + 1)
                 for i in range(0, len(at), 4) for _ in range(3)][:len(plain)]
    return Layer(plain, [a for a, _ in units], [b for _, b in units], layer.path + "base64/" + path, layer), len(data)


def scan_text(text: str) -> list[tuple[str, int, int, str]]:
    """All findings as (kind, start, end, path), in code points of ``text``, by start and kind.

    The path is empty for findings in the text itself. A finding inside a layer covers the part
    of the text it was decoded from, and is left out where the same span is known already.
    """
    found: dict[tuple[int, int, str], str] = {}
    work, room = [Layer(text, range(len(text)), range(1, len(text) + 1))], MOST_UNPACKED
    while work:
        layer = work.pop(0)
        for kind, (pattern, least) in KINDS.items():
            for m in pattern.finditer(layer.text):
                if len(m[1]) >= least:
                    start, end = layer.span(*m.span()) if layer.outer else m.span()
                    found.setdefault((start, end, kind), layer.path)
        inner = []
        if "%" in layer.text or "\\" in layer.text:
            inner.append(_unescape(layer))
        decoded = tried = 0  # ends of the wrapped base64 that was decoded, or taken line by line
        for m in _BASE64.finditer(layer.text):
            if m.start() < decoded:
                continue
            lines = [m.span()] if m.start() < tried else _wrapped_lines(layer.text, m)
            tried = max(tried, lines[-1][1])
            # The last line may be a word that follows the base64.
            for some in [lines, lines[:-1], lines[:1]][:len(lines)]:
                try:
                    plain = _decode(layer, some, room)
                except OverflowError:
                    found.setdefault((*layer.span(some[0][0], some[-1][1]), "bomb"), layer.path + "base64/")
                    decoded = some[-1][1]
                    break
                if plain:
                    inner.append(plain[0])
                    room -= plain[1]
                    decoded = some[-1][1]
                    break
        work += [x for x in inner if x and not x.repeats()]
    order = [*KINDS, "bomb"]
    return sorted(((kind, start, end, path) for (start, end, kind), path in found.items()),
                  key=lambda x: (x[1], order.index(x[0]), x[2]))


_SPANS = "array<struct<kind: string, start: long, end: long, path: string>>"


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and ``found``, the findings of scan_text, for every row of docs.

    A null text counts as empty and has none. Other columns of docs are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                          ("path", pa.string())])
        for batch in batches:
            rows = [[dict(zip(("kind", "start", "end", "path"), x)) for x in scan_text(t.as_py() or "")]
                    for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(span))],
                                             ["doc_id", "found"])

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id long, found {_SPANS}")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, counts and places of the secrets in its text and in the layers it wraps."""
    plain = F.filter("found", lambda x: x.path == "")
    count = lambda kind: F.size(F.filter("found", lambda x: (x.path == "") & (x.kind == kind))).cast("long")
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
