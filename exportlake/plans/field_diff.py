"""Differences between two snapshots field by field, for records that have a key.

The row diff shows an edited record as two unrelated rows.  Here records are matched by
key, and every field that differs gets a row of its own with both values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exportlake.functions.text import MISSING_TOKENS
from exportlake.plans.compare import Sides, TextSnapshot, normalize_cells, pair_files
from exportlake.session import local_rows

#: Key columns of the data sets that have a key, by archive name.
KEYS = {
    "Organizational Units.zip": ("OrgUnitId",),
    "Assignment Summary.zip": ("DropboxId",),
    "Discussion Topics.zip": ("TopicId",),
    "Discussion Posts.zip": ("PostId",),
    "User Enrollments.zip": ("OrgUnitId", "UserId"),
    "Assignment Submissions.zip": ("DropboxId", "OrgUnitId", "SubmitterId"),
}


def field_differences(snapshot: TextSnapshot, sides: Sides = Sides(), keys: dict[str, tuple[str, ...]] = KEYS) -> DataFrame:
    """Rows (tenant, file_name, record_key, column_name, change, value_a, value_b).

    Only columns that both sides have, by exact name, are compared, after missing-value
    tokens, HTML, white space and case are evened out.  ``change`` is 'changed' for a field
    that differs; 'only_a' or 'only_b' for a record of one side, and 'ambiguous' if a
    side holds different records under one key: these have no column and no values.
    Records that are equal in all compared columns count once.
    """
    spark = snapshot.archives.sparkSession
    pairs = pair_files(snapshot, sides, include_b_only=False).where(
        F.col("file_name").isin(list(keys)) & F.col("rows_a").isNotNull() & F.col("rows_b").isNotNull())
    layout = []
    for r in pairs.collect():
        a, b = list(r["header_a"] or []), list(r["header_b"] or [])
        common = [n for n in dict.fromkeys(a) if n in b]
        if set(keys[r["file_name"]]) <= set(common):
            at = [common.index(k) for k in keys[r["file_name"]]]
            layout += [(r["file_a"], r["tenant"], r["file_name"], True, [a.index(n) for n in common], at, common),
                       (r["file_b"], r["tenant"], r["file_name"], False, [b.index(n) for n in common], at, common)]
    about = local_rows(spark, layout, "file_id bigint, tenant string, file_name string, is_a boolean, places array<int>, "
                                      "key array<int>, names array<string>")
    stored = F.transform("places", lambda i: F.coalesce(F.get("fields", i), F.lit("")))
    cells = F.transform(stored, lambda x: F.when(x.isin(*MISSING_TOKENS), F.lit("")).otherwise(x))
    rows = (snapshot.staged.records.where(F.col("record_no") > 0).join(about, "file_id")
            .select("tenant", "file_name", "is_a", "key", "names", cells.alias("cells")))
    # Only cells with markup or entities need the HTML parser.
    rows = normalize_cells(rows.withColumn("flags", F.transform("cells", lambda x: x.contains("<") | x.contains("&"))))
    record = ["tenant", "file_name", F.transform("key", lambda i: F.get("values", i)).alias("record_key"), "names"]
    group = ["tenant", "file_name", "record_key", "names"]
    side = lambda is_a: F.when(F.col("is_a") == F.lit(is_a), F.col("values"))
    matched = (rows.select(*record, "is_a", "values").distinct().groupBy(*group)
               .agg(F.count(side(True)).alias("n_a"), F.count(side(False)).alias("n_b"),
                    F.min(side(True)).alias("a"), F.min(side(False)).alias("b")))
    whole = (F.when((F.col("n_a") > 1) | (F.col("n_b") > 1), "ambiguous").when(F.col("n_b") == 0, "only_a")
             .when(F.col("n_a") == 0, "only_b"))
    fields = F.filter(F.arrays_zip(F.col("names").alias("name"), F.col("a").alias("a"), F.col("b").alias("b")),
                      lambda f: f["a"] != f["b"])
    one = F.array(F.struct(F.lit("").alias("name"), F.lit(None).cast("string").alias("a"), F.lit(None).cast("string").alias("b")))
    return (matched.withColumn("whole", whole)
            .select("tenant", "file_name", "record_key", F.coalesce("whole", F.lit("changed")).alias("change"),
                    F.explode(F.when(F.col("whole").isNotNull(), one).otherwise(fields)).alias("f"))
            .select("tenant", "file_name", "record_key", F.col("f.name").alias("column_name"), "change",
                    F.col("f.a").alias("value_a"), F.col("f.b").alias("value_b")))
