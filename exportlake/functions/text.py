"""Column functions for names and text.

All but ``html_to_text`` are built from JVM-side Spark functions so that they
stay inside whole-stage code generation.  ``html_to_text`` needs an HTML
tokenizer and runs as an Arrow-batched pandas UDF over the standard library
parser; callers apply it only to values that need it.
"""

from __future__ import annotations

import html.parser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# White space as Python's str.split() sees it: Unicode white space plus the
# information separators U+001C..U+001F, which Java's (?U)\s leaves out.
WHITESPACE_RUN = r"(?U)[\s\x1c-\x1f]+"

# A value "looks like HTML" when, ignoring case, it has '<', optional white
# space, one of these tag names, then a space or '>'.
HTML_TAGS = ("p", "ul", "li", "strong", "em", "span", "div", "br", "a")
HTML_PATTERN = r"(?iU)<[\s\x1c-\x1f]*(" + "|".join(HTML_TAGS) + r")[ >]"

# Missing-value tokens that the comparison reads as an empty cell (the
# default NA strings of the pandas CSV reader), matched exactly.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)


def table_name_slug(file_name: Column | str) -> Column:
    """Archive file name -> table name.

    Drops the trailing '.zip', lower-cases, turns every run of characters
    outside a-z0-9 into '_' and trims '_' at both ends.
    """
    col = F.col(file_name) if isinstance(file_name, str) else file_name
    base = F.regexp_replace(col, r"\.zip$", "")
    slug = F.regexp_replace(F.lower(base), r"[^a-z0-9]+", "_")
    return F.regexp_replace(slug, r"^_+|_+$", "")


def normalize_text(c: Column) -> Column:
    """Collapse white-space runs to one space, trim, lower-case."""
    return F.lower(F.trim(F.regexp_replace(c, WHITESPACE_RUN, " ")))


def looks_like_html(c: Column) -> Column:
    """True when the value contains an opening tag of a common text element."""
    return c.rlike(HTML_PATTERN)


def fill_missing(c: Column) -> Column:
    """Null or a missing-value token -> ''."""
    return F.when(c.isNull() | c.isin(*MISSING_TOKENS), F.lit("")).otherwise(c)


class _TextCollector(html.parser.HTMLParser):
    """Collects text nodes, leaving out comments and script/style bodies."""

    _SKIP = {"script", "style"}

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parts: list[str] = []
        self._skip_depth = 0

    def handle_starttag(self, tag, attrs):
        if tag in self._SKIP:
            self._skip_depth += 1

    def handle_endtag(self, tag):
        if tag in self._SKIP and self._skip_depth:
            self._skip_depth -= 1

    def handle_data(self, data):
        if not self._skip_depth:
            self.parts.append(data)


def extract_html_text(value: str | None) -> str:
    """Text nodes of an HTML fragment joined without separator ('' for null)."""
    if value is None or value == "":
        return ""
    parser = _TextCollector()
    parser.feed(value)
    parser.close()
    return "".join(parser.parts)


def clean_html_value(value: str | None) -> str:
    """HTML text extraction followed by white-space normalization."""
    return " ".join(extract_html_text(value).split()).lower()


@F.pandas_udf(StringType())
def html_to_text(values: pd.Series) -> pd.Series:
    """Plain, normalized text of each value, read as HTML."""
    return values.map(clean_html_value)


@F.pandas_udf(ArrayType(StringType()))
def html_cells_to_text(cells: pd.Series, flags: pd.Series) -> pd.Series:
    """Replace the cells whose flag is set by their HTML text (not normalized)."""
    out = []
    for row, marks in zip(cells, flags):
        if row is None:
            out.append(None)
            continue
        values = list(row)
        for i, mark in enumerate(marks if marks is not None else ()):
            if mark and i < len(values):
                values[i] = extract_html_text(values[i])
        out.append(values)
    return pd.Series(out)


__all__ = [
    "HTML_PATTERN", "MISSING_TOKENS", "WHITESPACE_RUN",
    "clean_html_value", "extract_html_text", "fill_missing", "html_cells_to_text",
    "html_to_text", "looks_like_html", "normalize_text", "table_name_slug",
]
