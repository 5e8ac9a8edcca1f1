"""Jobs end to end on the smallest sample warehouse: sinks, rescoring, streaming."""

import os

import pytest
from pyspark.sql import functions as F

from optiscore.config import DEFAULT_PARAMS
from optiscore.operators.scoring import SUMMARY_CLOTHING, SUMMARY_HARDLINE
from optiscore.plans import jobs
from optiscore.session import checkpoint_root, is_folder, materialize, new_work_dir, temporary_work_dirs
from optiscore.sources import sinks, versions
from optiscore.sources.tables import MissingColumnsError, read_table
from optiscore.streaming import weekly_sales as ws


@pytest.fixture(scope="module")
def wh_dir(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def scored_run(spark, wh_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("run"))
    return jobs.run_scoring(spark, wh_dir, out)


def test_extract_replaces_only_extracted_departments(spark, wh_dir, tmp_out):
    path = os.path.join(tmp_out, "inv")
    jobs.run_extract(spark, wh_dir, path)
    full_count = jobs.read_extract(spark, path).count()
    before = {d: n for d, n in jobs.read_extract(spark, path).groupBy("dept_code").count().collect()}
    dept = sorted(before)[0]
    # Rerun one department with a stricter floor: only its partition changes.
    jobs.run_extract(spark, wh_dir, path, DEFAULT_PARAMS.with_(departments=(dept,), min_units=10**9))
    after = {d: n for d, n in jobs.read_extract(spark, path).groupBy("dept_code").count().collect()}
    assert {d: n for d, n in after.items() if d != dept} == {d: n for d, n in before.items() if d != dept}
    assert dept not in after
    # Rerunning the full extract restores the same rows, with no duplicates.
    jobs.run_extract(spark, wh_dir, path)
    again = jobs.read_extract(spark, path)
    keys = ["dept_code", "plu", "colour", "store_number", "pl_year", "pl_week"]
    assert again.count() == full_count == again.select(*keys).distinct().count()


def test_missing_required_column_stops_the_run(spark, tmp_out):
    bad = os.path.join(tmp_out, "till_sales.parquet")
    spark.range(3).withColumnRenamed("id", "line_id").write.parquet(bad)
    with pytest.raises(MissingColumnsError):
        read_table(spark, tmp_out, "till_sales")


def test_scoring_run_writes_every_output(spark, scored_run):
    hl = spark.read.parquet(scored_run["summary_hardline"])
    cl = spark.read.parquet(scored_run["summary_clothing"])
    assert hl.columns == SUMMARY_HARDLINE and cl.columns == SUMMARY_CLOTHING
    m, _ = jobs.read_checkpoint(spark, os.path.dirname(scored_run["option_metrics"]))
    assert m.count() == m.select("dept_code", "option").distinct().count()
    assert hl.count() + cl.count() <= m.count()
    assert set(r.label for r in hl.union(hl).collect()) <= {"01_HIT", "02_MID", "03_KIT"}
    for name in ("class_thresholds", "peer_thresholds"):
        t = spark.read.parquet(scored_run[name])
        man = [c for c in t.columns if c.endswith("_man")]
        assert man and t.where(F.coalesce(*[F.col(c) for c in man]).isNotNull()).count() == 0


def test_work_folders_go_with_their_job(spark):
    kept = new_work_dir(spark, "kept")
    with temporary_work_dirs():
        gone = new_work_dir(spark, "gone")
        for path in (kept, gone):
            spark.range(3).write.parquet(path)
    assert is_folder(spark, kept)
    with pytest.raises(Exception, match="FileNotFound"):
        is_folder(spark, gone)


def test_empty_scope_still_writes_full_schema(spark, wh_dir, tmp_out):
    root = checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(root))
    paths = jobs.run_scoring(spark, wh_dir, tmp_out,
                             DEFAULT_PARAMS.with_(departments=("no-such-dept",)))
    hl = spark.read.parquet(paths["summary_hardline"])
    assert hl.count() == 0 and hl.columns == SUMMARY_HARDLINE
    assert set(os.listdir(root)) == before    # no intermediate table is left


def test_rescoring_without_effective_edits_reproduces_the_run(spark, scored_run, tmp_out):
    run_dir = os.path.dirname(scored_run["option_metrics"])
    # Made-up edits that match nothing: trailing space, other case, unknown option.
    edits = spark.createDataFrame(
        [("1-2-1", "999 Nothing", 1, 0), ("1-1-1", "1 red ", 1, 0)],
        "dept_code string, option string, item_exclusion int, multi_overwrite int")
    out = jobs.run_item_rescoring(spark, run_dir, edits, tmp_out)
    for name, cols in (("summary_hardline", SUMMARY_HARDLINE), ("summary_clothing", SUMMARY_CLOTHING)):
        a = spark.read.parquet(scored_run[name]).select(*cols)
        b = spark.read.parquet(out[name]).select(*cols)
        assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_rescoring_stops_on_empty_edits(spark, scored_run, tmp_out):
    run_dir = os.path.dirname(scored_run["option_metrics"])
    empty = spark.createDataFrame([], "dept_code string, option string, item_exclusion int, multi_overwrite int")
    assert jobs.run_item_rescoring(spark, run_dir, empty, tmp_out) is None
    assert not os.listdir(tmp_out)


def test_excluding_an_option_keeps_it_scored(spark, scored_run, tmp_out):
    run_dir = os.path.dirname(scored_run["option_metrics"])
    reported = [t.select("dept_code", "option", "item_excl") for t in jobs.read_summaries(spark, run_dir)]
    target = reported[0].unionByName(reported[1]).where("item_excl = 0").orderBy("dept_code", "option").first()
    edits = spark.createDataFrame([(target.dept_code, target.option, 1, 0)],
                                  "dept_code string, option string, item_exclusion int, multi_overwrite int")
    out = jobs.run_item_rescoring(spark, run_dir, edits, tmp_out)
    rows = (spark.read.parquet(out["summary_hardline"]).select("dept_code", "option", "item_excl", "multi", "label")
            .unionByName(spark.read.parquet(out["summary_clothing"]).select("dept_code", "option", "item_excl", "multi", "label"))
            .where((F.col("dept_code") == target.dept_code) & (F.col("option") == target.option)).collect())
    assert [(r.item_excl, r.multi) for r in rows] == [(1, 0)] and rows[0].label is not None
    m2, _ = jobs.read_checkpoint(spark, run_dir)
    assert m2.where("exclusion_code = 1").count() == 0


def test_threshold_rescoring_without_edits_keeps_ros_scores(spark, scored_run, tmp_out):
    run_dir = os.path.dirname(scored_run["option_metrics"])
    none = spark.createDataFrame([], "edit_id bigint, dept_code string, edit_level string, group_key string, "
                                     "metric string, tier int, manual_value double, edited_at timestamp")
    out = jobs.run_threshold_rescoring(spark, run_dir, none, tmp_out)
    a = spark.read.parquet(scored_run["summary_hardline"]).where("ros_score IS NOT NULL")
    b = spark.read.parquet(out["summary_hardline"])
    j = a.alias("a").join(b.alias("b"), ["dept_code", "option"])
    assert j.where("a.ros_score <> b.ros_score OR a.ros_margin_score <> b.ros_margin_score").count() == 0


def test_stream_equals_batch_and_restarts_without_double_counting(spark, wh_dir, tmp_out):
    till = spark.read.parquet(os.path.join(wh_dir, "till_sales.parquet"))
    cal = spark.read.parquet(os.path.join(wh_dir, "calendar_days.parquet"))
    feed = os.path.join(tmp_out, "feed")
    cut = till.approxQuantile("line_id", [0.5], 0.0)[0]
    till.where(F.col("line_id") > cut).coalesce(1).write.parquet(os.path.join(feed, "part1"))
    first = spark.read.parquet(os.path.join(feed, "part1"))
    rest = till.where(F.col("line_id") <= cut)
    table, ckpt = os.path.join(tmp_out, "table"), os.path.join(tmp_out, "ckpt")
    q = ws.start_weekly_sales_stream(spark, ws.till_stream(spark, feed + "/*"), cal, table, ckpt)
    q.awaitTermination()
    # Second delivery after a restart: the remaining lines plus re-sent copies.
    resent = first.orderBy("line_id").limit(50)
    # The second delivery also holds lines older than any in the first.
    rest.unionByName(resent).coalesce(1).write.parquet(os.path.join(feed, "part2"))
    q = ws.start_weekly_sales_stream(spark, ws.till_stream(spark, feed + "/*"), cal, table, ckpt)
    q.awaitTermination()
    got = sorted(tuple(r) for r in ws.read_weekly_sales(spark, table).collect())
    want = sorted(tuple(r) for r in ws.weekly_sales_batch(till, cal).collect())
    assert got == want


def test_a_new_checkpoint_adds_to_the_lines_of_earlier_streams(spark, wh_dir, tmp_out):
    till = spark.read.parquet(os.path.join(wh_dir, "till_sales.parquet"))
    cal = spark.read.parquet(os.path.join(wh_dir, "calendar_days.parquet"))
    table = os.path.join(tmp_out, "table")
    for part in (0, 1):
        feed = os.path.join(tmp_out, f"feed{part}")
        till.where(F.col("line_id") % 2 == part).coalesce(1).write.parquet(feed)
        ws.start_weekly_sales_stream(spark, ws.till_stream(spark, feed), cal, table,
                                     os.path.join(tmp_out, f"checkpoint{part}")).awaitTermination()
    assert sorted(ws.read_weekly_sales(spark, table).collect()) == sorted(ws.weekly_sales_batch(till, cal).collect())


def test_a_failed_rewrite_leaves_the_old_rows(spark, tmp_out):
    def rows(n):
        return spark.range(n).selectExpr("id", "concat('1-1-', id % 3) AS dept_code")

    path = os.path.join(tmp_out, "table")
    sinks.write_by_department(rows(30), path)
    fails = rows(300).withColumn("id", F.when(F.col("id") == 299, F.raise_error(F.lit("made to fail")).cast("long"))
                                 .otherwise(F.col("id")))
    for departments in (None, ("1-1-0",)):
        with pytest.raises(Exception, match="made to fail"):
            sinks.write_by_department(fails, path, departments=departments)
        assert sinks.read_by_department(spark, path, ["id", "dept_code"]).count() == 30
    assert len(versions.unused_folders(spark, path)) == 2
    # One department is replaced, one emptied, the third stays.
    sinks.write_by_department(rows(300).where("dept_code = '1-1-0'"), path, departments=("1-1-0", "1-1-1"))
    counts = sinks.read_by_department(spark, path, ["id", "dept_code"]).groupBy("dept_code").count().collect()
    assert {r["dept_code"]: r["count"] for r in counts} == {"1-1-0": 100, "1-1-2": 10}


def test_of_two_writers_at_once_the_later_fails(spark, tmp_out):
    before = versions.current(spark, tmp_out)
    versions.switch(spark, tmp_out, before, {"a": "one"})
    with pytest.raises(Exception, match="exists"):
        versions.switch(spark, tmp_out, before, {"a": "two"})
    assert versions.current(spark, tmp_out).folders == {"a": "one"}


def test_a_failed_run_leaves_the_last_one(spark, wh_dir, tmp_out, monkeypatch):
    jobs.run_scoring(spark, wh_dir, tmp_out)
    saved = jobs.read_summaries(spark, tmp_out)[0].count()
    metrics = {r.dept_code: r["count"] for r in jobs.read_checkpoint(spark, tmp_out)[0].groupBy("dept_code").count().collect()}
    dept = min(metrics)
    scope = DEFAULT_PARAMS.with_(departments=(dept,), min_units=10**9)
    with monkeypatch.context() as patched:
        def stop(*_):
            raise RuntimeError("stopped")
        patched.setattr(jobs, "write_scoring_outputs", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            jobs.run_scoring(spark, wh_dir, tmp_out, scope)
    assert jobs.read_summaries(spark, tmp_out)[0].count() == saved
    # A run of one department keeps what is saved for the others.
    jobs.run_scoring(spark, wh_dir, tmp_out, scope)
    after = {r.dept_code: r["count"] for r in jobs.read_checkpoint(spark, tmp_out)[0].groupBy("dept_code").count().collect()}
    assert after == {d: n for d, n in metrics.items() if d != dept}


def test_published_reports_are_rescored_as_planners_left_them(spark, scored_run, tmp_out):
    run_dir = os.path.dirname(scored_run["option_metrics"])
    departments = spark.read.parquet(scored_run["class_thresholds"]).select("dept_code").distinct()
    jobs.publish_reports(spark, run_dir, departments, tmp_out)
    path = os.path.join(tmp_out, "summary_hardline")
    before = {(r.dept_code, r.option): r for r in sinks.read_published(spark, path).collect()}
    rows = {(r.dept_code, r.option): r for r in jobs.rescore_published(spark, tmp_out).collect()}
    assert before and before.keys() <= rows.keys()
    for key, r in before.items():
        assert rows[key].label_before == r.label and (rows[key].label == r.label or r.total_score is None)

    # A planner's column in the middle, and a cut-off that every option reaches.
    target = min(before)
    note = ' "a", b\n c '
    summary = sinks.read_published(spark, path)
    columns = [*summary.columns[:3], "note", *summary.columns[3:]]
    summary = materialize(summary.withColumn("note", F.lit(note)).select(*columns), "edited")
    sinks.publish_by_department(summary, departments, path)
    classes = sinks.read_published(spark, os.path.join(tmp_out, "class_cutoffs"))
    filled = materialize(classes.withColumn("ros_v_tier1_man", F.lit("0")), "edited")
    sinks.publish_by_department(filled, departments, os.path.join(tmp_out, "class_cutoffs"))
    rows = {(r.dept_code, r.option): r for r in jobs.rescore_published(spark, tmp_out).collect()}
    assert rows[target].own == {"note": note} and rows[target].ros_score in (0.0, 1.5)
    again = sinks.read_published(spark, path)
    assert again.columns == summary.columns and {r.note for r in again.collect()} == {note}
    assert {(r.dept_code, r.option): r.label for r in again.collect()} == {k: rows[k].label for k in before}
    assert sinks.read_published(spark, os.path.join(tmp_out, "class_cutoffs")).exceptAll(filled).count() == 0
