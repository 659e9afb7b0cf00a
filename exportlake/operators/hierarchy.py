"""Tree walks over the organizational hierarchy and discussion reply chains.

Spark has no recursive query, so walks are iterative DataFrame jobs whose
lineage is cut every round with a reliable ``checkpoint()`` into the shared
checkpoint folder.

* The organizational tree is shallow (root, departments, courses, sections),
  so ``org_unit_ancestors`` follows parents one level per round and its
  output, the ancestor pairs, is exactly what the callers need.
* Reply chains can be hundreds of posts deep.  Depths and roots use pointer
  jumping (each round doubles the distance a pointer covers), and subtree
  sizes use the matching doubling of partial sums, so both take
  O(log depth) rounds and never materialize ancestor-descendant pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COURSE_TYPE = "Course Offering"
SECTION_TYPE = "Section"
DEPARTMENT_TYPE = "Department"


def _cut(df: DataFrame) -> DataFrame:
    """Materialize a round's state in the shared checkpoint folder."""
    return df.checkpoint(eager=True)


def org_unit_ancestors(org_units: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Every (unit, ancestor) pair with its distance along ``parentid``.

    A chain stops at a null parent, at an id with no org_units row (which is
    still listed), or when it would revisit an id already on it (the unit
    itself included).
    """
    units = org_units.select("orgunitid", "parentid").dropDuplicates(["orgunitid"])
    step = units.select(F.col("orgunitid").alias("ancestorid"), F.col("parentid").alias("next"))
    pairs = _cut(units.where(F.col("parentid").isNotNull()
                             & (F.col("parentid") != F.col("orgunitid")))
                 .select("orgunitid", F.col("parentid").alias("ancestorid"),
                         F.lit(1).alias("distance")))
    frontier = pairs
    rounds = 0
    while max_rounds is None or rounds < max_rounds:
        rounds += 1
        nxt = (frontier.join(step, "ancestorid")
               .where(F.col("next").isNotNull() & (F.col("next") != F.col("orgunitid")))
               .select("orgunitid", F.col("next").alias("ancestorid"),
                       (F.col("distance") + 1).alias("distance"))
               .join(pairs.select("orgunitid", "ancestorid"), ["orgunitid", "ancestorid"],
                     "left_anti"))
        nxt = _cut(nxt)
        if nxt.isEmpty():
            break
        pairs = _cut(pairs.unionByName(nxt))
        frontier = nxt
    return pairs.select("orgunitid", "ancestorid", F.col("distance").cast("int"))


def department_rollup(org_units: DataFrame, access_log: DataFrame,
                      submissions: DataFrame) -> DataFrame:
    """Courses, sections, visits and submissions under each department.

    Facts are reduced to one row per unit before they meet the tree, so the
    rollup joins small per-unit tables only.
    """
    units = org_units.select("orgunitid", "type")
    under = (org_unit_ancestors(org_units).select("orgunitid", "ancestorid")
             .unionByName(units.select("orgunitid", F.col("orgunitid").alias("ancestorid"))))
    depts = org_units.where(F.col("type") == DEPARTMENT_TYPE).select(
        F.col("orgunitid").alias("ancestorid"), "name")
    visits = access_log.distinct().groupBy("orgunitid").agg(F.count(F.lit(1)).alias("visits"))
    subs = submissions.distinct().groupBy("orgunitid").agg(
        F.count(F.lit(1)).alias("submissions"))
    members = (under.join(depts.select("ancestorid"), "ancestorid")
               .join(units, "orgunitid")
               .join(visits, "orgunitid", "left")
               .join(subs, "orgunitid", "left"))
    rolled = members.groupBy("ancestorid").agg(
        F.count(F.when(F.col("type") == COURSE_TYPE, 1)).alias("courses"),
        F.count(F.when(F.col("type") == SECTION_TYPE, 1)).alias("sections"),
        F.coalesce(F.sum("visits"), F.lit(0)).cast("long").alias("visits"),
        F.coalesce(F.sum("submissions"), F.lit(0)).cast("long").alias("submissions"))
    return (depts.join(rolled, "ancestorid", "left")
            .fillna(0, ["courses", "sections", "visits", "submissions"])
            .select(F.col("ancestorid").alias("orgunitid"), "name", "courses", "sections",
                    "visits", "submissions"))


def _reply_edges(posts: DataFrame) -> DataFrame:
    """One row per postid with its parent and whether that parent exists."""
    nodes = posts.select("postid", "parentpostid").dropDuplicates(["postid"])
    known = nodes.select(F.col("postid").alias("parentpostid"), F.lit(True).alias("parent_known"))
    # Thread starters stay out of the join: their null keys would all meet in one task.
    replies = nodes.where(F.col("parentpostid").isNotNull()).join(known, "parentpostid", "left")
    return (replies.select("postid", "parentpostid",
                           F.coalesce("parent_known", F.lit(False)).alias("parent_known"))
            .unionByName(nodes.where(F.col("parentpostid").isNull())
                         .withColumn("parent_known", F.lit(False))))


def _chain_ends(edges: DataFrame) -> DataFrame:
    """Pointer jumping to the end of every post's parent chain.

    Returns (postid, end, steps, open_end, cyclic, lowest): ``end`` is the last
    post of the chain that exists in the table, ``steps`` its distance,
    ``open_end`` whether the chain left the table through an unknown parent,
    ``cyclic`` whether it never ends (it runs into a reply cycle), and
    ``lowest`` the least id on it.  A chain that never ends is followed for more
    steps than there are posts, all such chains equally far, so their ends are
    exactly the posts on cycles.
    """
    n = edges.count()
    state = _cut(edges.select(
        "postid",
        F.when(F.col("parent_known"), F.col("parentpostid")).otherwise(F.col("postid")).alias("ptr"),
        F.when(F.col("parent_known"), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("steps"),
        (~F.col("parent_known")).alias("done"),
        (F.col("parentpostid").isNotNull() & ~F.col("parent_known")).alias("open_end"),
        F.lit(False).alias("cyclic"),
        F.when(F.col("parent_known"), F.least("postid", "parentpostid")).otherwise(F.col("postid")).alias("lowest")))
    while True:
        pending = state.where(~F.col("done"))
        if pending.isEmpty():
            break
        target = state.select(F.col("postid").alias("ptr"), F.col("ptr").alias("t_ptr"),
                              F.col("steps").alias("t_steps"), F.col("done").alias("t_done"),
                              F.col("open_end").alias("t_open"),
                              F.col("cyclic").alias("t_cyclic"), F.col("lowest").alias("t_lowest"))
        steps = F.col("steps") + F.col("t_steps")
        moved = pending.join(target, "ptr").select(
            "postid", F.col("t_ptr").alias("ptr"), steps.alias("steps"),
            (F.col("t_done") | F.col("t_cyclic") | (steps > n)).alias("done"),
            F.col("t_open").alias("open_end"),
            (F.col("t_cyclic") | (~F.col("t_done") & (steps > n))).alias("cyclic"),
            F.least("lowest", "t_lowest").alias("lowest"))
        state = _cut(state.where(F.col("done")).unionByName(moved))
    return state.select("postid", F.col("ptr").alias("end"), "steps", "open_end", "cyclic", "lowest")


def thread_reply_depth(posts: DataFrame) -> DataFrame:
    """Depth in the reply tree and the post at the top of each post's chain.

    Null when the chain reaches a parent that is not in the table or runs
    into a cycle.
    """
    ends = _chain_ends(_reply_edges(posts))
    valid = ~F.col("open_end") & ~F.col("cyclic")
    return ends.select("postid",
                       F.when(valid, F.col("steps")).cast("int").alias("depth"),
                       F.when(valid, F.col("end")).alias("root"))


def reply_tree_sizes(posts: DataFrame) -> DataFrame:
    """Direct replies and all (transitive) replies of every post.

    With J_k(u) the 2^k-th ancestor of u and S_k(v) the number of v's
    descendants at distance 1..2^k: S_{k+1}(v) = S_k(v) + sum of S_k(u) over
    the u with J_k(u) = v, and J_{k+1}(u) = J_k(J_k(u)).  A parent that is
    not in the table ends a chain.  Posts on a reply cycle are counted as the
    tops of their trees first; then each gets all other posts of the trees of
    its cycle, as all of them lead to it.
    """
    edges = _reply_edges(posts)
    ends = _chain_ends(edges)
    on_cycle = ends.where("cyclic").select(F.col("end").alias("postid")).distinct()
    cycles = ends.join(on_cycle, "postid").select("postid", F.col("lowest").alias("cycle"))
    links = _cut(edges.join(cycles, "postid", "left")
                 .select("postid", "cycle", F.when(F.col("parent_known"), F.col("parentpostid")).alias("parent"))
                 .withColumn("jump", F.when(F.col("cycle").isNull(), F.col("parent"))))
    direct = (links.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("postid"))
              .agg(F.count(F.lit(1)).alias("direct_replies"), F.count("jump").alias("below")))
    state = _cut(links.join(direct, "postid", "left").fillna(0, ["direct_replies", "below"])
                 .select("postid", "cycle", "jump", "direct_replies", "below"))
    while not (moving := state.where(F.col("jump").isNotNull())).isEmpty():
        lifted = moving.groupBy(F.col("jump").alias("postid")).agg(F.sum("below").alias("lifted"))
        hop = state.select(F.col("postid").alias("jump"), F.col("jump").alias("next_jump"))
        # Only posts that still have a way to go are joined to their next jump.
        moved = (moving.join(hop, "jump").drop("jump").withColumnRenamed("next_jump", "jump")
                 .unionByName(state.where(F.col("jump").isNull())))
        state = _cut(moved.join(lifted, "postid", "left")
                     .select("postid", "cycle", "jump", "direct_replies",
                             (F.col("below") + F.coalesce("lifted", F.lit(0))).alias("below")))
    around = state.where(F.col("cycle").isNotNull())
    others = around.groupBy("cycle").agg((F.sum(F.col("below") + 1) - 1).alias("descendants"))
    return (state.where(F.col("cycle").isNull()).select("postid", "direct_replies", F.col("below").alias("descendants"))
            .unionByName(around.join(others, "cycle").select("postid", "direct_replies", "descendants")))


ORG_UNIT_ANCESTORS_SQL = """
WITH RECURSIVE walk(orgunitid, ancestorid, distance, path) AS (
    SELECT orgunitid, parentid, 1, [orgunitid, parentid] FROM org_units
    WHERE parentid IS NOT NULL AND parentid <> orgunitid
    UNION ALL
    SELECT w.orgunitid, u.parentid, w.distance + 1, list_append(w.path, u.parentid)
    FROM walk w JOIN org_units u ON u.orgunitid = w.ancestorid
    WHERE u.parentid IS NOT NULL AND NOT list_contains(w.path, u.parentid)
)
SELECT orgunitid, ancestorid, CAST(min(distance) AS INTEGER) AS distance FROM walk GROUP BY 1, 2
"""

THREAD_REPLY_DEPTH_SQL = """
WITH RECURSIVE p AS (SELECT DISTINCT ON (postid) postid, parentpostid FROM posts),
walk(postid, cur, parent, steps, path) AS (
    SELECT postid, postid, parentpostid, 0, [postid] FROM p
    UNION ALL
    SELECT w.postid, q.postid, q.parentpostid, w.steps + 1, list_append(w.path, q.postid)
    FROM walk w JOIN p q ON q.postid = w.parent
    WHERE NOT list_contains(w.path, q.postid)
),
last AS (SELECT DISTINCT ON (postid) postid, cur, parent, steps FROM walk ORDER BY postid, steps DESC)
SELECT postid, CASE WHEN parent IS NULL THEN CAST(steps AS INTEGER) END AS depth,
       CASE WHEN parent IS NULL THEN cur END AS root
FROM last
"""

REPLY_TREE_SIZES_SQL = """
WITH RECURSIVE p AS (SELECT DISTINCT ON (postid) postid, parentpostid FROM posts),
walk(postid, anc, path) AS (
    SELECT q.postid, q.parentpostid, [q.postid, q.parentpostid] FROM p q
    WHERE q.parentpostid IN (SELECT postid FROM p) AND q.parentpostid <> q.postid
    UNION ALL
    SELECT w.postid, q.parentpostid, list_append(w.path, q.parentpostid)
    FROM walk w JOIN p q ON q.postid = w.anc
    WHERE q.parentpostid IN (SELECT postid FROM p) AND NOT list_contains(w.path, q.parentpostid)
),
d AS (SELECT anc, count(DISTINCT postid) AS n FROM walk GROUP BY anc),
c AS (SELECT parentpostid, count(*) AS n FROM p GROUP BY 1)
SELECT p.postid, coalesce(c.n, 0) AS direct_replies, coalesce(d.n, 0) AS descendants
FROM p LEFT JOIN c ON c.parentpostid = p.postid LEFT JOIN d ON d.anc = p.postid
"""
