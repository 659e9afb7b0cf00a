import pytest
from pyspark.sql import functions as F

from exportlake.functions.text import (clean_html_value, fill_missing, looks_like_html,
                                       normalize_text, table_name_slug)

SLUGS = [
    ("Organizational Units.zip", "organizational_units"),
    ("Assignment Submissions (1).zip", "assignment_submissions_1"),
    ("Users.v2.zip", "users_v2"),
    ("Élèves.zip", "l_ves"),
    ("2024 Grades.zip", "2024_grades"),
    ("---.zip", ""),
]


def test_table_name_slug(spark):
    df = spark.createDataFrame(SLUGS, "file_name string, expected string")
    got = df.select(table_name_slug(F.col("file_name")).alias("slug"), "expected").collect()
    assert [r.slug for r in got] == [r.expected for r in got]


# (value, detected as HTML, cleaned text)
HTML_CASES = [
    ("<p>Hello <b>World</b></p>", True, "hello world"),
    ("<p>a</p><p>b</p>", True, "ab"),
    ("a<br />b", True, "ab"),
    ("a<br/>b", False, "a<br/>b"),
    ("<h1>Title</h1>", False, "<h1>title</h1>"),
    ('<DIV class="x">A&nbsp;&amp; B</DIV>', True, "a & b"),
    ("x < a y", True, "x < a y"),
    ("A &amp; B", False, "a &amp; b"),
]


@pytest.mark.parametrize("value,is_html,cleaned", HTML_CASES)
def test_html_rules(spark, value, is_html, cleaned):
    row = spark.createDataFrame([(value,)], "v string").select(
        looks_like_html(F.col("v")).alias("html"), normalize_text(F.col("v")).alias("plain")
    ).first()
    assert row.html == is_html
    assert (clean_html_value(value) if is_html else row.plain) == cleaned


def test_html_text_skips_comments_scripts_and_styles():
    value = "<p>a</p><!-- note --><script>var x = 1 < 2;</script><style>p{}</style><p>B&amp;c</p>"
    assert clean_html_value(value) == "ab&c"
    assert clean_html_value(None) == ""
    assert clean_html_value("") == ""


def test_normalize_matches_python_whitespace(spark):
    # Made-up text with every kind of white space Python splits on.
    value = "  A b\tC\x1cd E \n"
    row = spark.createDataFrame([(value,)], "v string").select(
        normalize_text(F.col("v")).alias("n")).first()
    assert row.n == " ".join(value.split()).lower()


def test_missing_tokens(spark):
    df = spark.createDataFrame([("NULL",), ("Null",), ("N/A",), (None,), ("x",)], "v string")
    assert [r.v for r in df.select(fill_missing(F.col("v")).alias("v")).collect()] == \
        ["", "Null", "", "", "x"]
