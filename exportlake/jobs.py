"""Runnable jobs: each takes a session and the folder holding the tables.

A job reads the tables it needs from ``folder`` (one Parquet dataset per
table), runs the library's DataFrame code over the whole of them and returns
the result.  Jobs that also write (mirror tables, CSV exports, diffs) put
their output in a fresh location under the shared checkpoint folder and
return a DataFrame describing what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exportlake.operators import (access, approx, assignments, courses, discussions, hierarchy,
                                  quality, reports, silence)
from exportlake.plans import audit, compare, export, extracts, field_diff, history, mirror, warehouse
from exportlake.plans.loading import stage_archives
from exportlake.session import ensure_utc, input_fingerprint, shared_dir, work_path
from exportlake.streaming import access as stream_access
from exportlake.streaming import core as streams
from exportlake.streaming import reports as stream_reports
from exportlake.sources.tables import DATASET_TABLES, read_table, table_path


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, folder, name)


def _tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {n: _t(spark, folder, n) for n in DATASET_TABLES}


# ---------------------------------------------------------------- reports

def _assignments(spark: SparkSession, folder: str) -> DataFrame:
    return reports.assignments_report(_t(spark, folder, "submissions"),
                                      _t(spark, folder, "assignment_summary"),
                                      _t(spark, folder, "org_units"))


def _posts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.posts_report(_t(spark, folder, "posts"), _t(spark, folder, "topics"),
                                _t(spark, folder, "org_units"))


def _exported(spark: SparkSession, name: str, report: DataFrame) -> DataFrame:
    """Export a report as CSV; its rows are computed once, for the export and the caller."""
    path = work_path(spark, "reports")
    report.write.parquet(path)
    report = spark.read.parquet(path)
    export.export_queries(spark, {name: report}, work_path(spark, "exports"))
    return report


def assignments_report(spark: SparkSession, folder: str) -> DataFrame:
    """The assignments report for the chosen courses, also exported as CSV."""
    return _exported(spark, "assignments", _assignments(spark, folder))


def posts_report(spark: SparkSession, folder: str) -> DataFrame:
    """The posts report for the chosen courses, also exported as CSV."""
    return _exported(spark, "posts", _posts(spark, folder))


def assignments_report_all_courses(spark: SparkSession, folder: str) -> DataFrame:
    """Every course's submissions with course, assignment, points and formatted dates."""
    return reports.assignments_report(_t(spark, folder, "submissions"),
                                      _t(spark, folder, "assignment_summary"),
                                      _t(spark, folder, "org_units"), course_ids=None)


def posts_report_all_courses(spark: SparkSession, folder: str) -> DataFrame:
    """Every course's discussion posts with course, topic and formatted post date."""
    return reports.posts_report(_t(spark, folder, "posts"), _t(spark, folder, "topics"),
                                _t(spark, folder, "org_units"), course_ids=None)


def export_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Export both course reports as CSV under one run stamp."""
    named = {"assignments": _assignments(spark, folder), "posts": _posts(spark, folder)}
    return export.export_queries(spark, named, work_path(spark, "exports"))


# Example of user SQL over the data-set tables: submissions per course
# offering with its name, the kind of ad-hoc question the SQL entry point is
# for.
NAMED_SQL_EXAMPLE = """
SELECT o.orgunitid, o.code, o.name,
       count(s.dropboxid) AS submissions,
       count(DISTINCT s.submitterid) AS submitters
FROM org_units o
LEFT JOIN submissions s ON s.orgunitid = o.orgunitid
WHERE o.type = 'Course Offering'
GROUP BY o.orgunitid, o.code, o.name
"""


def run_named_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Run a SQL report over the data-set tables by name and export it."""
    session = spark.newSession()
    return export.run_named_sql(session, NAMED_SQL_EXAMPLE, _tables(session, folder),
                                out_dir=work_path(spark, "exports"),
                                name="course_submissions")


# ---------------------------------------------------------------- access log

def daily_course_access(spark: SparkSession, folder: str) -> DataFrame:
    """Visits and distinct visitors per course and day."""
    return access.daily_course_access(_t(spark, folder, "access_log"))


def learner_last_access(spark: SparkSession, folder: str) -> DataFrame:
    """First and last visit and the number of visits per user and course."""
    return access.learner_last_access(_t(spark, folder, "access_log"))


def inactive_learners(spark: SparkSession, folder: str) -> DataFrame:
    """Enrolled learners with no visit to their course in the last thirty days of term."""
    return access.inactive_learners(_t(spark, folder, "enrollments"),
                                    _t(spark, folder, "access_log"))


def predict_silent_learners(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each enrolled learner is not to visit the course in the last thirty days of term."""
    return silence.silence_chances(_t(spark, folder, "enrollments"), _t(spark, folder, "access_log"))


def weekly_active_learners(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct visitors per course and Monday-started week."""
    return access.weekly_active_learners(_t(spark, folder, "access_log"))


def user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's visits split into sessions at gaps over thirty minutes."""
    return access.user_sessions(_t(spark, folder, "access_log"))


def approx_distinct_learners(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct visitors per course (HyperLogLog)."""
    return approx.approx_distinct_learners(_t(spark, folder, "access_log"))


def approx_daily_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users per day and per week from mergeable daily sketches."""
    return approx.approx_daily_visitors(_t(spark, folder, "access_log"))


def approx_top_courses(spark: SparkSession, folder: str) -> DataFrame:
    """Every course with at least one percent of all visits, and its visit count."""
    return approx.approx_top_courses(_t(spark, folder, "access_log"))


# ---------------------------------------------------------------- courses

def course_engagement_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One line per course offering: learners, visits, visitors, posts, submissions."""
    return courses.course_engagement_summary(
        _t(spark, folder, "org_units"), _t(spark, folder, "enrollments"),
        _t(spark, folder, "access_log"), _t(spark, folder, "posts"),
        _t(spark, folder, "submissions"))


def learner_course_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One line per learner and course: visits, posts, submissions, scores, last activity."""
    return courses.learner_course_profile(
        _t(spark, folder, "enrollments"), _t(spark, folder, "access_log"), _t(spark, folder, "posts"),
        _t(spark, folder, "assignment_summary"), _t(spark, folder, "submissions"))


def dormant_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Open topics that never received a live post."""
    return courses.dormant_topics(_t(spark, folder, "topics"), _t(spark, folder, "posts"))


def enrollment_role_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Enrollment events and enrolled/unenrolled users per course and role."""
    return courses.enrollment_role_counts(_t(spark, folder, "enrollments"))


def org_unit_ancestors(spark: SparkSession, folder: str) -> DataFrame:
    """Every unit-ancestor pair of the organizational tree with its distance."""
    return hierarchy.org_unit_ancestors(_t(spark, folder, "org_units"))


def department_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Courses, sections, visits and submissions under each department."""
    return hierarchy.department_rollup(_t(spark, folder, "org_units"),
                                       _t(spark, folder, "access_log"),
                                       _t(spark, folder, "submissions"))


# ---------------------------------------------------------------- discussions

def course_posting_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Posts, threads, posters, replies and posting span per course."""
    return discussions.course_posting_activity(_t(spark, folder, "posts"))


def thread_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Size, replies, participants and active span per discussion thread."""
    return discussions.thread_stats(_t(spark, folder, "posts"))


def top_posters_per_course(spark: SparkSession, folder: str) -> DataFrame:
    """The five most active posters of each course."""
    return discussions.top_posters_per_course(_t(spark, folder, "posts"))


def reply_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Time from each thread's first post to its first reply."""
    return discussions.reply_latency(_t(spark, folder, "posts"))


def html_cleanup_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Every discussion message as plain, normalized text."""
    return discussions.html_cleanup_posts(_t(spark, folder, "posts"))


def thread_reply_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Each post's depth in its reply tree and the post at the top."""
    return hierarchy.thread_reply_depth(_t(spark, folder, "posts"))


def reply_tree_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Direct and transitive reply counts of every post."""
    return hierarchy.reply_tree_sizes(_t(spark, folder, "posts"))


# ---------------------------------------------------------------- assignments

def assignment_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Per live assignment folder, how many enrolled learners submitted."""
    return assignments.assignment_completion(_t(spark, folder, "assignment_summary"),
                                             _t(spark, folder, "submissions"),
                                             _t(spark, folder, "enrollments"))


def late_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Per folder with a due date, late submissions and the worst delay."""
    return assignments.late_submissions(_t(spark, folder, "assignment_summary"),
                                        _t(spark, folder, "submissions"))


def feedback_read_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per course, how much graded feedback learners have read and how fast."""
    return assignments.feedback_read_rate(_t(spark, folder, "submissions"))


def score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-bucket histogram of score percentages per folder, over-scores apart."""
    return assignments.score_distribution(_t(spark, folder, "assignment_summary"),
                                          _t(spark, folder, "submissions"))


def assignment_score_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, min, max and deviation of scores per folder."""
    return assignments.assignment_score_stats(_t(spark, folder, "assignment_summary"),
                                              _t(spark, folder, "submissions"))


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 90th-percentile score per folder from quantile summaries."""
    return assignments.approx_score_quantiles(_t(spark, folder, "submissions"))


# ---------------------------------------------------------------- quality

def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the reports' inner joins drop, per table and missing reference."""
    return quality.orphan_references(_tables(spark, folder))


def duplicate_rows_per_table(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-row repeats and key conflicts in each data-set table."""
    return quality.duplicate_rows_per_table(_tables(spark, folder))


def html_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How many values of every text column look like HTML, over all rows."""
    return quality.html_column_profile(_tables(spark, folder))


# ---------------------------------------------------------------- archives

def _files(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "export_files")


def _staged(spark: SparkSession, folder: str, subset: str) -> str:
    """A reusable staging location for parsed archives of ``folder``.

    Keyed by the exact input files and the archive subset, so jobs over the
    same input share one parse and a changed input is parsed again.
    """
    key = input_fingerprint(spark, table_path(folder, "export_files"))
    return f"{shared_dir(spark)}/exportlake/staged/{key}-{subset}"


def archive_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every member of every archive with sizes and the archive's MD5."""
    return audit.archive_inventory(_files(spark, folder))


def archive_record_count(spark: SparkSession, folder: str) -> DataFrame:
    """CSV records per archive counted from raw lines."""
    return audit.archive_record_count(_files(spark, folder))


def snapshot_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every archive and write the problem report next to the mirror."""
    problems = audit.snapshot_validation(spark, _files(spark, folder),
                                         _staged(spark, folder, "all"))
    path = work_path(spark, "mirror", "validation")
    problems.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def quarantine_malformed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Keep dropped records in a quarantine table."""
    bad = audit.quarantine_malformed_rows(spark, _files(spark, folder),
                                          _staged(spark, folder, "all"))
    path = work_path(spark, "mirror", "quarantine")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def count_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded, text and raw-line record counts of every archive side by side."""
    return audit.count_reconciliation(spark, _files(spark, folder),
                                      _staged(spark, folder, "all"))


def extract_all_csvs(spark: SparkSession, folder: str) -> DataFrame:
    """Unpack every CSV member into one flat directory per snapshot folder."""
    return audit.extract_all_csvs(_files(spark, folder), work_path(spark, "extracted"))


def build_mirror(spark: SparkSession, folder: str) -> DataFrame:
    """Load every archive of every snapshot folder as a typed table."""
    return mirror.build_mirror(spark, _files(spark, folder), work_path(spark, "mirror"))


def _current_mirror(spark: SparkSession, folder: str) -> tuple[str, DataFrame]:
    """The mirror of ``folder``'s archives, refreshed through every generation.

    The mirror lives under the shared folder, keyed by the exact input files,
    so jobs over the same input share it: refreshing a current mirror reuses
    its published runs and loads nothing.
    """
    root = (f"{shared_dir(spark)}/exportlake/mirrors/"
            f"{input_fingerprint(spark, table_path(folder, 'export_files'))}")
    actions = mirror.refresh_mirror(spark, _files(spark, folder), root)
    return root, actions


def refresh_mirror(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh each folder's mirror over all generations; the actions of every run."""
    return _current_mirror(spark, folder)[1]


def refresh_history(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of every mirror table after each refresh run, with the change."""
    return mirror.refresh_history(spark, _current_mirror(spark, folder)[0])


def refresh_mirror_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh every generation through an interrupted first attempt.

    Each generation's run first stops after writing its tables (nothing is
    published), then runs again and completes; the final manifest is
    returned.
    """
    files = _files(spark, folder)
    root = work_path(spark, "mirror")
    catalog_path = work_path(spark, "catalog")
    mirror.archive_catalog(files).write.parquet(catalog_path)
    catalog = spark.read.parquet(catalog_path)
    gens = [r[0] for r in files.select("generation").distinct().orderBy("generation").collect()]
    for g in gens:
        at = files.where(F.col("generation") == g)
        at_catalog = catalog.where(F.col("generation") == g)
        mirror.refresh_run(spark, at, root, g, publish=False, catalog=at_catalog)
        mirror.refresh_run(spark, at, root, g, catalog=at_catalog)
    return mirror.read_manifest(spark, root).select(
        "tenant", "side", F.col("file").alias("file_name"), "md5", "table_name", "row_count")


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of every mirror table of every folder after the last refresh run."""
    root = _current_mirror(spark, folder)[0]
    return mirror.read_manifest(spark, root).select(
        "tenant", "side", F.col("table_name").alias("Table"), F.col("row_count").alias("Row_Count"))


def mirror_storage(spark: SparkSession, folder: str) -> DataFrame:
    """Every copy of a mirror table in storage, by the week that loaded it, and whether it is still needed."""
    return mirror.stored_tables(spark, _current_mirror(spark, folder)[0]).drop("location")


def mirror_row_history(spark: SparkSession, folder: str) -> DataFrame:
    """From which to which weekly generation every record of every mirror table was there."""
    root, files = _current_mirror(spark, folder)[0], _files(spark, folder)
    staged = stage_archives(spark, files, _staged(spark, folder, "all"))
    for run in mirror.complete_runs(spark, root):
        history.extend_history(spark, root, run, files.where(F.col("generation") == run), staged)
    return history.read_history(spark, root)


def snapshot_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Gather all snapshot folders into one table per data set; what each of its columns holds."""
    exports = warehouse.read_exports(spark, _files(spark, folder), staged_path=_staged(spark, folder, "all"))
    return warehouse.snapshot_warehouse(exports, work_path(spark, "warehouse"))


def exports_to_reports(spark: SparkSession, folder: str) -> DataFrame:
    """From zipped exports to reports in one run: each folder's submissions with course and assignment.

    The posts report is exported from the same data.
    """
    exports = warehouse.read_exports(spark, _files(spark, folder), warehouse.REPORT_DATA_SETS)
    path = work_path(spark, "reports")
    warehouse.assignments_from_exports(exports).write.parquet(path)
    report = spark.read.parquet(path)
    export.export_queries(spark, {"assignments": report, "posts": warehouse.posts_from_exports(exports)},
                          work_path(spark, "exports"))
    return report


def refresh_tallies(spark: SparkSession, folder: str) -> DataFrame:
    """Per folder and run: how many files each refresh action touched, and which tables."""
    return mirror.run_tallies(_current_mirror(spark, folder)[1])


def open_mirror(spark: SparkSession, folder: str) -> DataFrame:
    """Open each folder's mirror in a new session and list its tables."""
    return mirror.open_mirror(spark, _current_mirror(spark, folder)[0])


def _pair_subset(sides: compare.Sides) -> str:
    return f"g{sides.generation}-{sides.a}-{sides.b}"


def _comparison(spark: SparkSession, folder: str, always_diff: bool,
                include_b_only: bool) -> DataFrame:
    files = _files(spark, folder)
    sides = compare.Sides()
    result = compare.compare_snapshots(spark, files, sides, always_diff, include_b_only,
                                       _staged(spark, folder, _pair_subset(sides)))
    return compare.write_comparison(result, work_path(spark, "diffs"), mirror.run_stamp(), sides)


def compare_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Compare warehouse and hub exports file by file; write diffs where counts differ."""
    return _comparison(spark, folder, always_diff=False, include_b_only=False)


def compare_snapshots_always_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Compare every paired file by rows, and list hub-only files too."""
    return _comparison(spark, folder, always_diff=True, include_b_only=True)


def row_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Row diff of every readable, aligned pair of files, whatever the counts."""
    files = _files(spark, folder)
    sides = compare.Sides()
    chosen = files.where((F.col("generation") == sides.generation)
                         & F.col("side").isin(sides.a, sides.b))
    snapshot = compare.read_text_snapshot(spark, chosen, _staged(spark, folder, _pair_subset(sides)))
    pairs = compare.pair_files(snapshot, sides, include_b_only=False)
    ready = pairs.where(F.col("rows_a").isNotNull() & F.col("rows_b").isNotNull()
                        & F.col("aligned"))
    diffs = compare.row_diff(snapshot, ready, sides)
    path = work_path(spark, "diffs", "rows")
    diffs.write.mode("overwrite").parquet(path)
    diffs = spark.read.parquet(path)
    compare.write_diff_files(diffs, ready.select("tenant", "file_name", F.col("header_a")
                                                 .alias("header")),
                             work_path(spark, "diffs"), mirror.run_stamp(), sides)
    return diffs


def header_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Columns whose name or position differs between the two sides' headers."""
    files = _files(spark, folder)
    sides = compare.Sides()
    chosen = files.where((F.col("generation") == sides.generation)
                         & F.col("side").isin(sides.a, sides.b))
    snapshot = compare.read_text_snapshot(spark, chosen, _staged(spark, folder, _pair_subset(sides)))
    return compare.header_differences(snapshot, sides)


def field_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Fields that differ between the two sides' records of equal key."""
    files, sides = _files(spark, folder), compare.Sides()
    chosen = files.where((F.col("generation") == sides.generation) & F.col("side").isin(sides.a, sides.b))
    return field_diff.field_differences(
        compare.read_text_snapshot(spark, chosen, _staged(spark, folder, _pair_subset(sides))), sides)


# ---------------------------------------------------------------- catalog

def _plan(spark: SparkSession, folder: str, names=None) -> DataFrame:
    ensure_utc(spark)
    return extracts.extract_plan(_t(spark, folder, "extract_responses"), names)


def extract_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The newest full extract of every catalog entry, or why there is none."""
    return _plan(spark, folder).select(*extracts.PLAN_COLUMNS)


def extract_plan_listed(spark: SparkSession, folder: str) -> DataFrame:
    """The extract plan for the fifteen data sets of the default list."""
    return _plan(spark, folder, extracts.DEFAULT_DATASETS).select(*extracts.PLAN_COLUMNS)


def extract_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """How old each selected extract was when its catalog was fetched."""
    return extracts.extract_freshness(_plan(spark, folder))


def catalog_status_tallies(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalog and status, how many data sets and which."""
    return extracts.catalog_status_tallies(_plan(spark, folder))


def extract_download_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalog, how many full extracts would be fetched and their bytes."""
    return extracts.extract_download_volume(_t(spark, folder, "extract_responses"),
                                            _plan(spark, folder))


def download_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Which selected extracts are missing from their tenant's folder, or newer than the copy there."""
    return extracts.download_backlog(_plan(spark, folder), _files(spark, folder))


# ---------------------------------------------------------------- streaming

def _stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None):
    ensure_utc(spark)
    schema = _t(spark, folder, name).schema
    # As a pattern, the path may name one file or a folder of files.
    path = table_path(folder, f"[{name[0]}]{name[1:]}")
    return streams.read_stream(spark, path, schema, files_per_batch=files_per_batch)


def stream_access_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-course daily visit counts kept current from the streaming access log."""
    out = work_path(spark, "streams", "access_counts")
    return stream_access.access_counts(_stream(spark, folder, "access_log"), out + "/table",
                                       out + "/checkpoint").read()


def stream_access_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The access log written onward as a stream with exact repeats removed."""
    out = work_path(spark, "streams", "access_dedup")
    path = stream_access.access_dedup(_stream(spark, folder, "access_log"), out + "/table",
                                      out + "/checkpoint")
    return spark.read.parquet(path)


def stream_user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """User sessions built continuously from the streaming access log."""
    out = work_path(spark, "streams", "user_sessions")
    return stream_access.user_sessions(_stream(spark, folder, "access_log"), out + "/table",
                                       out + "/checkpoint")


def stream_hourly_course_access(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly visits and visitors per course, corrected as late rows arrive."""
    out = work_path(spark, "streams", "hourly_course_access")
    return stream_access.hourly_course_access(_stream(spark, folder, "access_log"),
                                              out + "/table", out + "/checkpoint").read()


def stream_late_row_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Access rows that arrive later than the allowed lateness, set aside."""
    out = work_path(spark, "streams", "late_rows")
    return stream_access.late_row_audit(_stream(spark, folder, "access_log"), out + "/table",
                                        out + "/checkpoint").read()


def stream_posts_report(spark: SparkSession, folder: str) -> DataFrame:
    """Posts-report lines appended as posts arrive."""
    out = work_path(spark, "streams", "posts_report")
    path = stream_reports.posts_report_stream(
        _stream(spark, folder, "posts"), _t(spark, folder, "topics"),
        _t(spark, folder, "org_units"), out + "/table", out + "/checkpoint")
    return spark.read.parquet(path)


def stream_archive_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Archives loaded into the mirror as they land; newer copies replace older."""
    out = work_path(spark, "streams", "archive_ingest")
    registry = stream_reports.archive_ingest(_stream(spark, folder, "export_files"),
                                             out + "/mirror", out + "/checkpoint")
    return registry.read().select("tenant", "side", "table_name", "generation", "file_name",
                                  "row_count")
