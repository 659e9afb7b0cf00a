"""Reply trees with cycles, and refreshes over gaps between generations; all rows are made up."""

from conftest import files_frame, make_zip

from exportlake.operators.hierarchy import reply_tree_sizes, thread_reply_depth
from exportlake.plans import audit


def _sizes(spark, parents):
    posts = spark.createDataFrame(list(parents.items()), "postid long, parentpostid long")
    return {r.postid: (r.direct_replies, r.descendants) for r in reply_tree_sizes(posts).collect()}


def test_posts_on_a_cycle_keep_their_replies(spark):
    assert _sizes(spark, {1: 2, 2: 1, 3: 1, 4: 3}) == {1: (2, 3), 2: (1, 3), 3: (1, 1), 4: (0, 0)}


def test_replies_to_self_unknown_and_nothing(spark):
    parents = {1: 1, 2: 1, 3: None, 4: 3, 5: 99, 6: 5, 10: 11, 11: 12, 12: 10, 13: 12}
    assert _sizes(spark, parents) == {1: (2, 1), 2: (0, 0), 3: (1, 1), 4: (0, 0), 5: (1, 1), 6: (0, 0),
                                      10: (1, 3), 11: (1, 3), 12: (2, 3), 13: (0, 0)}
    posts = spark.createDataFrame(list(parents.items()), "postid long, parentpostid long")
    depth = {r.postid: (r.depth, r.root) for r in thread_reply_depth(posts).collect()}
    assert depth[4] == (1, 3) and depth[3] == (0, 3) and depth[6] == depth[13] == depth[1] == (None, None)


def test_archives_without_a_name_clash(spark):
    one = make_zip([("a.csv", "id\n1\n")])
    files = files_frame(spark, [("t", "s", 1, ".zip", one), ("t", "s", 1, "-.zip", one)])
    problems = [r.problem for r in audit.snapshot_validation(spark, files).collect()]
    assert sorted(problems) == ["empty_name"] * 2 + ["name_clash"] * 2
