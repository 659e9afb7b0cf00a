"""Data-quality audits of the data-set tables.

These answer "how complete and clean is this export": rows that the reports'
inner joins drop, whole-row repeats and key conflicts, and how much of each
text column looks like HTML.  Each audit is one scan-and-aggregate per
table, unioned into a single result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from exportlake.functions.text import looks_like_html
from exportlake.sources.tables import DATASET_TABLES, ID_KEYS

HTML_SAMPLE_ROWS = 10

# (source table, target table, source columns, target columns) of every
# reference the reports rely on.
REFERENCES = (
    ("submissions", "assignment_summary", ("orgunitid", "dropboxid"), ("orgunitid", "dropboxid")),
    ("submissions", "org_units", ("orgunitid",), ("orgunitid",)),
    ("posts", "topics", ("orgunitid", "topicid"), ("orgunitid", "topicid")),
    ("posts", "org_units", ("orgunitid",), ("orgunitid",)),
    ("posts", "posts", ("parentpostid",), ("postid",)),
    ("topics", "org_units", ("orgunitid",), ("orgunitid",)),
    ("assignment_summary", "org_units", ("orgunitid",), ("orgunitid",)),
    ("enrollments", "org_units", ("orgunitid",), ("orgunitid",)),
    ("access_log", "org_units", ("orgunitid",), ("orgunitid",)),
)


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose reference matches no target row, and rows with a null reference.

    Source rows are counted per reference first, so the join sees each value
    once, however many rows share it or have none.
    """
    parts = []
    for source, target, src_cols, dst_cols in REFERENCES:
        keys = [f"k{i}" for i in range(len(src_cols))]
        src = (tables[source].select(*[F.col(c).alias(k) for c, k in zip(src_cols, keys)])
               .groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")))
        dst = tables[target].select(*[F.col(c).alias(k) for c, k in zip(dst_cols, keys)])
        any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        marked = src.join(dst.distinct().withColumn("_hit", F.lit(True)), keys, "left")
        parts.append(marked.agg(
            F.coalesce(F.sum(F.when(~any_null & F.col("_hit").isNull(), F.col("_n"))), F.lit(0)).alias("orphans"),
            F.coalesce(F.sum(F.when(any_null, F.col("_n"))), F.lit(0)).alias("nulls"),
        ).select(F.lit(source).alias("source_table"), F.lit(target).alias("target_table"),
                 "orphans", "nulls"))
    return _union_all(parts)


def duplicate_rows_per_table(tables: dict[str, DataFrame],
                             names: tuple[str, ...] = DATASET_TABLES) -> DataFrame:
    """Row count, distinct rows, repeats and key conflicts per table."""
    parts = []
    for name in names:
        df = tables[name]
        # One aggregation per distinct row gives the row multiplicities; a
        # second per key value (for tables with an id) counts conflicts.
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        key = ID_KEYS.get(name)
        if key:
            per_key = per_row.groupBy(key).agg(F.sum("_n").alias("_n"),
                                               F.count(F.lit(1)).alias("_d"))
            counts = per_key.agg(F.sum("_n").alias("rows"), F.sum("_d").alias("distinct_rows"),
                                 F.count(F.when(F.col("_d") > 1, 1)).alias("key_conflicts"))
        else:
            counts = per_row.agg(F.sum("_n").alias("rows"),
                                 F.count(F.lit(1)).alias("distinct_rows"),
                                 F.lit(None).cast("long").alias("key_conflicts"))
        rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
        distinct_rows = F.coalesce(F.col("distinct_rows"), F.lit(0)).cast("long")
        parts.append(counts.select(
            F.lit(name).alias("table_name"), rows.alias("rows"),
            distinct_rows.alias("distinct_rows"), (rows - distinct_rows).alias("duplicates"),
            "key_conflicts"))
    return _union_all(parts)


def html_column_profile(tables: dict[str, DataFrame],
                        names: tuple[str, ...] = DATASET_TABLES,
                        sample_rows: int = HTML_SAMPLE_ROWS) -> DataFrame:
    """How many values of each string column look like HTML.

    Counts come from one aggregation per table over all rows.  ``first10``
    reproduces the comparison's ten-row sample: the first ``sample_rows``
    non-null values ordered by the table's first column and the value, taken
    with a top-k (each task keeps its own k rows before one small merge).
    """
    parts = []
    for name in names:
        df = tables[name]
        first = df.columns[0]
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
        if not cols:
            continue
        aggs = []
        for c in cols:
            aggs += [F.count(c).alias(f"v_{c}"),
                     F.count(F.when(looks_like_html(F.col(c)), 1)).alias(f"h_{c}")]
        counts = df.agg(*aggs)
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"v_{c}").alias("values"),
                     F.col(f"h_{c}").alias("html_values")) for c in cols])).alias("s")
        ).select("s.*")
        samples = _union_all([
            df.where(F.col(c).isNotNull()).orderBy(first, c).limit(sample_rows)
            .agg(F.coalesce(F.max(looks_like_html(F.col(c))), F.lit(False)).alias("first10"))
            .select(F.lit(c).alias("column_name"), "first10")
            for c in cols])
        parts.append(stacked.join(samples, "column_name").select(
            F.lit(name).alias("table_name"), "column_name", "values", "html_values", "first10",
            F.when(F.col("values") > 0, F.col("html_values") / F.col("values")).alias("share")))
    return _union_all(parts)


ORPHAN_REFERENCES_SQL = """
SELECT 'submissions' AS source_table, 'assignment_summary' AS target_table,
  count(*) FILTER (WHERE s.orgunitid IS NOT NULL AND s.dropboxid IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM assignment_summary a WHERE a.orgunitid = s.orgunitid AND a.dropboxid = s.dropboxid))
    AS orphans,
  count(*) FILTER (WHERE s.orgunitid IS NULL OR s.dropboxid IS NULL) AS nulls FROM submissions s
UNION ALL
SELECT 'submissions', 'org_units',
  count(*) FILTER (WHERE s.orgunitid IS NOT NULL AND s.orgunitid NOT IN (SELECT orgunitid FROM org_units)),
  count(*) FILTER (WHERE s.orgunitid IS NULL) FROM submissions s
UNION ALL
SELECT 'posts', 'topics',
  count(*) FILTER (WHERE p.orgunitid IS NOT NULL AND p.topicid IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM topics t WHERE t.orgunitid = p.orgunitid AND t.topicid = p.topicid)),
  count(*) FILTER (WHERE p.orgunitid IS NULL OR p.topicid IS NULL) FROM posts p
UNION ALL
SELECT 'posts', 'org_units',
  count(*) FILTER (WHERE p.orgunitid IS NOT NULL AND p.orgunitid NOT IN (SELECT orgunitid FROM org_units)),
  count(*) FILTER (WHERE p.orgunitid IS NULL) FROM posts p
UNION ALL
SELECT 'posts', 'posts',
  count(*) FILTER (WHERE p.parentpostid IS NOT NULL AND p.parentpostid NOT IN (SELECT postid FROM posts)),
  count(*) FILTER (WHERE p.parentpostid IS NULL) FROM posts p
UNION ALL
SELECT 'topics', 'org_units',
  count(*) FILTER (WHERE t.orgunitid IS NOT NULL AND t.orgunitid NOT IN (SELECT orgunitid FROM org_units)),
  count(*) FILTER (WHERE t.orgunitid IS NULL) FROM topics t
UNION ALL
SELECT 'assignment_summary', 'org_units',
  count(*) FILTER (WHERE a.orgunitid IS NOT NULL AND a.orgunitid NOT IN (SELECT orgunitid FROM org_units)),
  count(*) FILTER (WHERE a.orgunitid IS NULL) FROM assignment_summary a
UNION ALL
SELECT 'enrollments', 'org_units',
  count(*) FILTER (WHERE e.orgunitid IS NOT NULL AND e.orgunitid NOT IN (SELECT orgunitid FROM org_units)),
  count(*) FILTER (WHERE e.orgunitid IS NULL) FROM enrollments e
UNION ALL
SELECT 'access_log', 'org_units',
  count(*) FILTER (WHERE l.orgunitid IS NOT NULL AND l.orgunitid NOT IN (SELECT orgunitid FROM org_units)),
  count(*) FILTER (WHERE l.orgunitid IS NULL) FROM access_log l
"""


def _duplicates_sql(name: str, key: str | None) -> str:
    conflicts = (f"(SELECT count(*) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {name}) "
                 f"GROUP BY {key} HAVING count(*) > 1))" if key else "CAST(NULL AS BIGINT)")
    return (f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows, "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS distinct_rows, "
            f"(SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name}))"
            f" AS duplicates, {conflicts} AS key_conflicts")


DUPLICATE_ROWS_PER_TABLE_SQL = "\nUNION ALL\n".join(
    _duplicates_sql(n, ID_KEYS.get(n)) for n in DATASET_TABLES)
