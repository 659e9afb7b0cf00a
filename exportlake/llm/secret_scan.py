"""Secrets in texts, also inside nested encodings.

Every text starts a worklist of layers.  A layer is scanned for secrets; then its
URL escapes, Unicode escapes, base64 runs and compressed data are unwrapped, and
what they hold joins the worklist, until nothing new appears.  A layer that was
seen before at the same place isn't opened again, so cycles end.  Each character of a layer knows
which part of the original text it came from, and so does every finding.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import hashlib
import lzma
import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exportlake.llm.common import documents

#: Kinds of secrets, the pattern of each, and the group and length that make a match count.
KINDS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}
# A faster way to the same hexadecimal runs: only those that are long enough.
LONG_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+|\\U[0-9A-Fa-f]{8}|(?:\\x[0-9A-Fa-f]{2})+")
SIGN, BREAK = r"[A-Za-z0-9+/_-]", r"[ \t]*(?:\r?\n|(?:\\r)?\\n)[ \t>]*"
#: Runs of base64 signs, also over line breaks, which may be written as escapes. A line that starts with a short word of prose isn't part.
BASE64 = re.compile(rf"""{SIGN}{{16,}}(?:{BREAK}(?:{SIGN}{{16,}}+|{SIGN}++(?=={{1,2}}(?!\w)|["<)\\]|'(?!\w)|[ \t]*(?:[\r\n]|\Z))))*={{0,2}}""")
#: The first line of wrapped data, if it is short because something stands before it.
SHORT_LINE = re.compile(rf"""(?<=[,:;"'=(>]){SIGN}{{1,15}}{BREAK}\Z""")
IS_BASE64 = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_"))
#: Readable signs by the number of bytes that each takes, as in UTF-8, UTF-16 and UTF-32. No secret is shorter than 12.
READABLE = {width: re.compile(rb"(?:[\t\r\n\x20-\x7e]" + rb"\0" * (width - 1) + rb"){11,}[\t\r\n\x20-\x7e]") for width in (1, 2, 4)}
#: Beginnings of compressed data, and what opens it.
PACKED = {b"\x1f\x8b": lambda: zlib.decompressobj(31), b"\x78\x01": zlib.decompressobj,
          b"\x78\x5e": zlib.decompressobj, b"\x78\x9c": zlib.decompressobj, b"\x78\xda": zlib.decompressobj,
          b"BZh": bz2.BZ2Decompressor, b"\xfd7zXZ": lzma.LZMADecompressor}
MAGIC = re.compile(b"|".join(map(re.escape, PACKED)))
NULS = re.compile(rb"\0*")
#: Unpacked data is scanned in pieces of this many bytes, so that it can't exhaust a task, and each piece repeats the end of the one before.
PIECE, OVERLAP = 1 << 26, 1 << 20


@dataclass
class Layer:
    """A text, and where each of its characters starts and ends in the original."""

    text: str
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None

    def span(self, start: int, end: int) -> tuple[int, int]:
        if self.starts is None:
            return start, end
        return int(self.starts[start:end].min()), int(self.ends[start:end].max())


def scan(text: str) -> list[tuple[str, int, int]]:
    """Secrets (kind, start, end) that a text shows as it is."""
    found = []
    for kind, (pattern, group, least) in KINDS.items():
        pattern = LONG_HEX if kind == "hex" else pattern
        found += [(kind, *m.span()) for m in pattern.finditer(text) if len(m[group]) >= least]
    return found


def _texts(data: bytes, starts: np.ndarray, ends: np.ndarray):
    """Layers of the text in bytes whose places are known. Bytes that aren't text become signs that no secret has."""
    if READABLE[1].search(data):
        text = data.decode("utf-8", "surrogateescape")
        if starts.strides == (0,):  # all bytes have one place
            yield Layer(text, starts[:len(text)], ends[:len(text)])
        else:
            code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
            sizes = np.where(code >> 8 == 0xDC, 1, 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000))
            last = np.cumsum(sizes) - 1
            yield Layer(text, starts[last - sizes + 1], ends[last])
    for width in (2, 4):
        for m in READABLE[width].finditer(data):
            part = slice(m.start(), m.end(), width)
            yield Layer(data[part].decode("ascii"), starts[part], ends[part])


def _plain(escape: str) -> tuple[str, list[int]]:
    """What a run of escapes of one kind stands for, and how many characters each sign of it took."""
    if escape[0] == "%" or escape[1] == "x":
        width = 3 if escape[0] == "%" else 4
        raw = binascii.unhexlify(re.sub(r"%|\\x", "", escape))
        text = raw.decode("utf-8", "replace")
        # Bytes that aren't UTF-8 become one sign each, which keeps the places right.
        sizes = [len(c.encode()) if c != "�" else 1 for c in text]
        if sum(sizes) != len(raw):
            text, sizes = raw.decode("latin-1"), [1] * len(raw)
        return text, [size * width for size in sizes]
    width = 6 if escape[1] == "u" else 10
    units = [int(escape[i + 2:i + width], 16) for i in range(0, len(escape), width)]
    signs, sizes, k = [], [], 0
    while k < len(units):
        pair = 0xD800 <= units[k] < 0xDC00 and k + 1 < len(units) and 0xDC00 <= units[k + 1] < 0xE000
        code = 0x10000 + ((units[k] - 0xD800) << 10) + units[k + 1] - 0xDC00 if pair else units[k]
        signs.append(chr(code) if code < 0x110000 and not 0xD800 <= code < 0xE000 else "�")
        sizes.append((1 + pair) * width)
        k += 1 + pair
    return "".join(signs), sizes


def _unescape(layer: Layer) -> Layer | None:
    """The whole layer with its URL and Unicode escapes replaced, so that a secret keeps the words around it."""
    parts, sizes, at = [], [], 0
    for m in ESCAPES.finditer(layer.text):
        text, widths = _plain(m[0])
        parts += [layer.text[at:m.start()], text]
        sizes += [np.ones(m.start() - at, np.int64), np.array(widths, np.int64)]
        at = m.end()
    if not parts:
        return None
    ends = np.cumsum(np.concatenate([*sizes, np.ones(len(layer.text) - at, np.int64)]))
    starts = np.concatenate([[0], ends[:-1]])
    if layer.starts is not None:
        starts, ends = layer.starts[starts], layer.ends[ends - 1]
    return Layer("".join([*parts, layer.text[at:]]), starts, ends)


def _streams(data: bytes, at: int):
    """What the compressed stream at a place holds, and those that follow it directly, bit by bit; with each bit, where to go on."""
    begin = at
    while magic := MAGIC.match(data, at):
        stream = PACKED[magic[0]]()
        while not stream.eof and at < len(data):
            try:
                # Little goes in at once, as much can come out.
                plain = stream.decompress(data[at:at + 1024])
            except (zlib.error, OSError, EOFError, ValueError, lzma.LZMAError):
                return
            at = min(at + 1024, len(data)) - len(stream.unused_data)
            yield plain, at if stream.eof else begin + 1
        at = NULS.match(data, at).end()


def _unpack(data: bytes):
    """What compressed data anywhere in these bytes holds, in pieces; damaged data gives what comes before the damage."""
    at = 0
    while magic := MAGIC.search(data, at):
        at, kept = magic.start() + 1, bytearray()
        for plain, after in _streams(data, magic.start()):
            at = max(at, after)
            kept += plain
            while len(kept) > PIECE:
                yield bytes(kept[:PIECE])
                del kept[:PIECE - OVERLAP]
        if kept:
            yield bytes(kept)


def _debase(layer: Layer, start: int, end: int):
    """Layers of what a base64 run holds, also in compressed data.

    Signs before the data, as of a path, may belong to the run, so it is decoded from each of its first four signs.
    """
    run = np.frombuffer(re.sub(r"\\[rn]", "  ", layer.text[start:end]).encode("ascii"), np.uint8)
    places = np.flatnonzero(IS_BASE64[run])
    signs = run[places].tobytes().translate(bytes.maketrans(b"-_", b"+/"))
    places += start
    for skipped in range(4):
        count = len(signs) - skipped
        count -= count % 4 == 1
        data = base64.b64decode(signs[skipped:skipped + count] + b"=" * (-count % 4))
        if any(readable.search(data) for readable in READABLE.values()):
            at = np.arange(len(data)) * 8
            first, last = places[skipped + at // 6], places[skipped + np.minimum((at + 7) // 6, count - 1)]
            yield from _texts(data, *((first, last + 1) if layer.starts is None else (layer.starts[first], layer.ends[last])))
        packed, seen = [data], set()
        while packed:
            for plain in _unpack(packed.pop()):
                if (digest := hashlib.sha256(plain).digest()) not in seen:
                    seen.add(digest)
                    packed.append(plain)
                    yield from _texts(plain, *(np.broadcast_to(np.int64(x), len(plain)) for x in layer.span(start, end)))


def unwrap(layer: Layer):
    """The layers one step below."""
    text = layer.text
    if "%" in text or "\\" in text:
        yield _unescape(layer)
    for m in BASE64.finditer(text):
        before = SHORT_LINE.search(text, max(0, m.start() - 40), m.start())
        yield from _debase(layer, before.start() if before else m.start(), m.end())


def find_secrets(text: str | None) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Secrets of a text as it is, and those together with the ones in its layers."""
    order = {kind: i for i, kind in enumerate(KINDS)}
    by_place = lambda s: (s[1], order[s[0]], s[2])
    work, seen = [Layer(text or "")], set()
    base = scan(work[0].text)
    found = set(base)
    while work:
        layer = work.pop()
        for inner in unwrap(layer):
            if inner is None:
                continue
            # Equal layers at different places are all opened: each shows secrets of its own.
            known = (inner.text, *inner.span(0, len(inner.text)))
            if known not in seen:
                seen.add(known)
                found.update((kind, *inner.span(a, b)) for kind, a, b in scan(inner.text))
                work.append(inner)
    return sorted(base, key=by_place), sorted(found, key=by_place)


def secret_spans(text: Column) -> Column:
    """Struct of ``base`` and ``spans``: lists of (kind, start, end) in code points, end exclusive."""
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf("base array<struct<kind:string,start:int,end:int>>, spans array<struct<kind:string,start:int,end:int>>")
    def spans(texts: pa.Array) -> pa.Array:
        named = lambda found: [dict(zip(("kind", "start", "end"), s, strict=True)) for s in found]
        both = [find_secrets(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([named(b[i]) for b in both], span) for i in (0, 1)],
                                          ["base", "spans"])

    return spans(text)


def find(docs: DataFrame, text: str = "text", output: str = "secrets") -> DataFrame:
    """Add the secrets of every whole text; null and empty texts have none."""
    return docs.withColumn(output, secret_spans(F.col(text)))


def redact(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """Replace every secret of a text by a mark; overlapping secrets get one mark. Null stays null."""
    @F.arrow_udf("string")
    def cover(texts: pa.Array) -> pa.Array:
        out = []
        for t in texts.to_pylist():
            parts, at = [], 0
            for _, start, end in find_secrets(t)[1]:
                if start >= at:
                    parts += [t[at:start], mark]
                at = max(at, end)
            out.append("".join([*parts, t[at:]]) if at else t)
        return pa.array(out, pa.string())

    return docs.withColumn(text, cover(text))


def joined(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind and digest of the plain ones, and all spans."""
    found = find(documents(spark, folder).select("doc_id", "text"))
    of = lambda kind: F.size(F.filter("secrets.base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(of, KINDS),
                        F.sha2(joined(F.col("secrets.base")).cast("binary"), 256).alias("base_sha256"),
                        joined(F.col("secrets.spans")).alias("spans"))
