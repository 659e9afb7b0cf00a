"""Fill-in-the-middle examples from documents, cut with the help of content-defined chunks.

A text becomes prefix, suffix and middle in another order, so that a model learns to
fill gaps.  To cut a text at the k-th code point, one has to count code points, and
to know whether it holds one of the marks itself.  Texts of a corpus share much, so this
is done once for each piece of content: a rolling hash over the last bytes chooses
where chunks end, wherever they stand in a text, and a cache keeps a summary of every
chunk: its number of code points, whether it holds a mark, and its first and last bytes,
which show marks across the border of two chunks.  The cache is keyed by the chunk itself, so
equal hashes alone never count as equal content.  Adding up the summaries finds the
chunk that a cut falls into, and only that chunk is decoded.

Chunks depend on the content only, so all tasks agree, and a lost task is simply
run again.  The cache holds a bounded number of bytes; what it drops is counted anew.

Null texts are empty; empty texts, and those that hold a mark, stay plain.  A null id is
hashed as an empty one.  Repeated rows give equal rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exportlake.llm.common import documents

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = (PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode())
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20

#: Bytes that the rolling hash looks at, and bits of it that are zero where a chunk ends: about 2 KB a chunk.
WINDOW = 16
END_BITS = 11
#: Bytes hashed together, and bytes of chunks that the cache of a task keeps.
PIECE = 1 << 20
CACHE_BYTES = 32 << 20
_SPREAD = np.random.Generator(np.random.PCG64(11)).integers(0, 2**32, 256, np.uint32)

CUT = pa.struct([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()),
                 ("output", pa.string())])


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Where chunks end in a run of bytes: after each window whose hash has its high bits zero."""
    found = []
    for start in range(0, max(len(data) - WINDOW + 1, 0), PIECE):
        values = _SPREAD[data[start:start + PIECE + WINDOW - 1]]
        rolled = np.zeros(len(values) - WINDOW + 1, np.uint32)
        for k in range(WINDOW):
            rolled = (rolled << np.uint32(1) | rolled >> np.uint32(31)) ^ values[k:k + len(rolled)]
        rolled *= np.uint32(0x9E3779B1)
        found.append(np.flatnonzero(rolled >> np.uint32(32 - END_BITS) == 0) + start + WINDOW)
    return np.concatenate([np.zeros(0, np.int64), *found])


@dataclass
class Summaries:
    """What is known of chunks, by their content."""
    known: dict[bytes, tuple[int, bool, bytes, bytes]] = field(default_factory=dict)
    size: int = 0

    def of(self, chunk: bytes) -> tuple[int, bool, bytes, bytes]:
        """Code points that begin in a chunk, whether it holds a mark, and its first and last two bytes."""
        summary = self.known.get(chunk)
        if summary is None:
            if self.size > CACHE_BYTES:
                self.known, self.size = {}, 0
            summary = (_begins(chunk), any(m in chunk for m in MARKS), chunk[:2], chunk[-2:])
            self.known[chunk] = summary
            self.size += len(chunk)
        return summary


def _begins(chunk: bytes) -> int:
    """Number of code points whose first byte is in the chunk."""
    if chunk.isascii():
        return len(chunk)
    return int(np.count_nonzero((np.frombuffer(chunk, np.uint8) & 0xC0) != 0x80))


def _offset(chunk: bytes, count: int) -> int:
    """Where the code point begins that has ``count`` others of the chunk before it."""
    if chunk.isascii():
        return count
    return int(np.flatnonzero((np.frombuffer(chunk, np.uint8) & 0xC0) != 0x80)[count])


def cut(text: bytes, ends: np.ndarray, summaries: Summaries, draws: tuple[int, int, int, int]) -> tuple:
    """One text's row of ``CUT``.

    ``ends`` are the ends of its chunks but the last; the draws choose two cuts, whether it
    stays plain, and whether the suffix comes first.
    """
    bounds = [0, *map(int, ends), len(text)]
    counts, marked, before = [0], False, b""
    for low, high in zip(bounds, bounds[1:]):
        count, holds, first, last = summaries.of(text[low:high])
        marked = marked or holds or any(m in before + first for m in MARKS)
        before = (before + last)[-2:] if high - low < 2 else last
        counts.append(counts[-1] + count)
    n = counts[-1]
    if not n or marked or draws[2] % 100 >= 100 - PLAIN_PERCENT:
        return n, "plain", None, None, text
    cuts = sorted(d % (n + 1) for d in draws[:2])
    places = []
    for c in cuts:
        # The chunk in which the next code point begins; a code point can reach over the border of two.
        i = int(np.searchsorted(counts, c, "right")) - 1
        places.append(bounds[i] + _offset(text[bounds[i]:bounds[i + 1]], c - counts[i]) if c < n else len(text))
    head, middle, tail = text[:places[0]], text[places[0]:places[1]], text[places[1]:]
    p, s, m = MARKS
    first = draws[3] % 100 < SUFFIX_FIRST_PERCENT
    output = b"".join([s, tail, p, head, m, middle] if first else [p, head, s, tail, m, middle])
    return n, "spm" if first else "psm", cuts[0], cuts[1] - cuts[0], output


def _infill(text: Column, draws: Column) -> Column:
    made: list[Summaries] = []  # one cache for each task's Python worker

    @F.arrow_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def infill(texts: pa.Array, draws: pa.Array) -> pa.Array:
        if not made:
            made.append(Summaries())
        rows = []
        for item, four in zip(texts, draws.to_pylist(), strict=True):
            whole = item.as_buffer().to_pybytes() if item.is_valid else b""
            ends = chunk_ends(np.frombuffer(whole, np.uint8))
            rows.append(cut(whole, ends[ends < len(whole)], made[0], four))
        return pa.StructArray.from_arrays(
            [pa.array([r[i] for r in rows], pa.binary() if kind.type == pa.string() and kind.name == "output" else kind.type)
             .cast(kind.type) for i, kind in enumerate(CUT)], fields=list(CUT))

    return infill(text, draws)


def draws(doc_id: Column, seed: int = 1) -> Column:
    """Four numbers under 2**32 that depend on the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])


def fill_in_middle(docs: DataFrame, seed: int = 1, doc_id: str = "doc_id", text: str = "text",
                   output: str = "infill") -> DataFrame:
    """Add a struct (n, form, prefix_chars, middle_chars, output) for every whole text.

    ``n`` counts code points; ``form`` is plain, psm (prefix, suffix, middle) or spm.
    """
    return docs.withColumn(output, _infill(F.col(text), draws(F.col(doc_id), seed)))


def restore(output: Column, form: Column) -> Column:
    """The text that an example was made from."""
    parts = F.split(output, "<[PSM]>", -1)
    second, third, last = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return (F.when(form == "psm", F.concat(second, last, third)).when(form == "spm", F.concat(third, last, second))
            .otherwise(output))


def document_infills(spark: SparkSession, folder: str) -> DataFrame:
    """Form, cuts and digests of the example that every document gives."""
    made = fill_in_middle(documents(spark, folder).select("doc_id", "text")).select("doc_id", "infill.*")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
                       digest(restore(F.col("output"), F.col("form"))).alias("restored_sha256"))
