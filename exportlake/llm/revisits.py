"""Not-modified revisits of a web archive, resolved to the response they stand for.

A crawler that gets "304 Not Modified" stores a revisit without a body.  Each revisit
is joined to the latest earlier full response of the same canonical URL.  If the
validators agree, the response's headers are brought up to date with those that a
304 answer may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Headers that a 304 answer may replace; all others describe the stored body.
PERMITTED = ("cache-control", "content-location", "date", "etag", "expires", "set-cookie", "vary")
# Query parameters that name a session or a campaign, not a page.
SESSION = r"^(?:jsessionid|phpsessid|sessionid|sid|utm_[a-z]+)(?:=|$)"


def canonical_url(url: Column) -> Column:
    """One form for all spellings of an address.

    Leaves out the scheme, a leading "www.", default ports, the fragment and
    session parameters, lower-cases the host and sorts the parameters.
    """
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    host = F.lower(F.regexp_extract(bare, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?]*)", 1))
    host = F.regexp_replace(F.regexp_replace(host, r"^www\.", ""), r":(?:80|443)?$", "")
    rest = F.regexp_replace(bare, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?]*", "")
    path = F.regexp_extract(rest, r"^[^?]*", 0)
    wanted = F.array_sort(F.filter(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&"),
                                   lambda p: (p != "") & ~F.lower(p).rlike(SESSION)))
    query = F.when(F.size(wanted) > 0, F.concat(F.lit("?"), F.array_join(wanted, "&"))).otherwise("")
    return F.concat(host, F.when(path == "", "/").otherwise(path), query)


def _lower_names(headers: Column) -> Column:
    """Headers with lower-case names; of names that differ in case only, the first counts."""
    entries = F.transform(F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>"))),
                          lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    return F.map_from_entries(F.filter(entries, lambda e, i: F.array_position(entries["key"], e["key"]) == i + 1))


def resolve_revisits(captures: DataFrame, slice_unit: str = "day") -> DataFrame:
    """Resolve every revisit in ``captures``.

    ``captures`` has record_id, url, captured (timestamp), kind ("response" or
    "revisit"), status, headers (map) and digest of the body.  Returns for each
    revisit: record_id, canonical, captured, response_id, result, and headers.
    The body is that of the record named by response_id.  ``result`` is
    "resolved", "changed" (a validator differs), "unchecked" (no validator on
    both sides) or "no_response"; only the first has merged headers.  Validators
    are the entity tag, else the digest, else the modification date.  Only
    responses with status 200 count, and earlier means before in time, or at the same
    time with a smaller record_id.  Revisits without a URL or time have no response.

    Time is cut into slices, and a URL's slices are looked up side by side, so an
    address that is captured all the time isn't gathered in one task.
    """
    names = ("record_id", "captured", "kind", "status", "digest")
    rows = (captures.where("kind in ('response', 'revisit')")
            .select(*names, canonical_url(F.col("url")).alias("canonical"), _lower_names(F.col("headers")).alias("headers"))
            .withColumn("slice", F.date_trunc(slice_unit, "captured")))
    full = (F.col("kind") == "response") & (F.col("status") == 200) & F.col("canonical").isNotNull() & F.col("captured").isNotNull()
    stored = F.when(full, F.struct("captured", "record_id", "headers", "digest"))
    before = Window.partitionBy("canonical", "slice").orderBy("captured", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    inside = rows.withColumn("found", F.last(stored, ignorenulls=True).over(before)).where("kind = 'revisit'")

    # For revisits without an earlier response in their slice: the last one of the slices before.
    lasts = (rows.where(full).groupBy("canonical", "slice")
             .agg(F.max_by(F.struct("captured", "record_id", "headers", "digest"), F.struct("captured", "record_id")).alias("last")))
    slices = rows.where("canonical is not null and slice is not null").select("canonical", "slice").distinct()
    earlier = Window.partitionBy("canonical").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (slices.join(lasts, ["canonical", "slice"], "left")
               .select("canonical", "slice", F.last("last", ignorenulls=True).over(earlier).alias("carried")))
    joined = inside.join(carried, ["canonical", "slice"], "left").withColumn(
        "found", F.when(F.col("canonical").isNotNull() & F.col("captured").isNotNull(), F.coalesce("found", "carried")))

    def same(one: Column, two: Column) -> Column:
        return F.when(one.isNotNull() & two.isNotNull(), one == two)

    tag = lambda h: F.regexp_replace(F.try_element_at(h, F.lit("etag")), "^W/", "")
    date = lambda h: F.try_element_at(h, F.lit("last-modified"))
    agree = F.coalesce(same(tag(F.col("headers")), tag(F.col("found.headers"))),
                       same(F.col("digest"), F.col("found.digest")),
                       same(date(F.col("headers")), date(F.col("found.headers"))))
    result = (F.when(F.col("found").isNull(), "no_response").when(agree.isNull(), "unchecked")
              .when(agree, "resolved").otherwise("changed"))
    fresh = F.map_filter("headers", lambda k, v: k.isin(*PERMITTED))
    merged = F.map_concat(F.map_filter("found.headers", lambda k, v: ~F.map_contains_key(fresh, k)), fresh)
    return (joined.withColumn("result", result)
            .select("record_id", "canonical", "captured", F.col("found.record_id").alias("response_id"), "result",
                    F.when(F.col("result") == "resolved", merged).alias("headers")))
