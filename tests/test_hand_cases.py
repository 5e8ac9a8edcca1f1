"""Worked examples of each scoring rule, on small rows built here."""

import pytest
from pyspark.sql import functions as F

from optiscore.config import DEFAULT_PARAMS as P
from optiscore.functions.columns import option_id, option_key
from optiscore.operators import clean, enrich, metrics, overrides, scoring, windows


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_store_grades_by_position_and_by_value(spark):
    sales = spark.createDataFrame(
        [("D", s, "ABC", float(v)) for s, v in [(1, 30), (2, 25), (3, 20), (4, 15), (5, 10)]],
        "dept_code string, store_number int, store_company string, dept_sales_value double")
    by_count = dict(rows(enrich.store_grade_by_count(sales, P), "store_number", "store_grade"))
    by_value = dict(rows(enrich.store_grade_by_value(sales, P), "store_number", "store_grade"))
    assert [by_count[s] for s in range(1, 6)] == [3, 2, 2, 1, 1]
    assert [by_value[s] for s in range(1, 6)] == [3, 2, 1, 1, 1]


def test_zero_department_total_grades_every_store_one(spark):
    sales = spark.createDataFrame([("D", 1, "A", 0.0), ("D", 2, "A", 0.0)],
                                  "dept_code string, store_number int, store_company string, dept_sales_value double")
    assert {g for _, g in rows(enrich.store_grade_by_value(sales, P), "store_number", "store_grade")} == {1}


def test_availability_only_exact_no_is_zero(spark):
    wide = spark.createDataFrame(
        [(1, "Red", "No", "Yes", None, "no", "YES ", "N/A")],
        "plu bigint, colour string, sku_alb_available string, sku_brv_available string, "
        "sku_cad_available string, sku_dun_available string, sku_esk_available string, "
        "sku_fen_available string")
    got = dict(rows(clean.availability_long(wide), "store_company", "available"))
    assert got == {"ALB": 0, "BRV": 1, "CAD": 1, "DUN": 1, "ESK": 1, "FEN": 1}


def test_conflicting_availability_rows_take_the_largest_flag(spark):
    wide = spark.createDataFrame([(1, "Red", "No"), (1, "Red", "Yes"), (2, None, "No")],
                                 "plu bigint, colour string, sku_alb_available string")
    got = {(p, c): a for p, c, a in rows(clean.availability_long(wide), "plu", "colour", "available")}
    assert got == {(1, "Red"): 1, (2, None): 0}


def test_option_key_multi_flag_and_grade_text(spark):
    df = spark.createDataFrame(
        [(10, "Multicolor", "1"), (11, "multicolour", " 2"), (12, None, "X"), (13, " Grey", "3"),
         (14, "Multi Stripe", None)],
        "plu bigint, colour string, store_grade string")
    from optiscore.functions.columns import clean_grade, multi_flag
    out = df.select("plu", option_key().alias("k"), multi_flag().alias("m"),
                    clean_grade().alias("g"))
    got = {r.plu: (r.k, r.m, r.g) for r in out.collect()}
    assert got[10] == ("10 Multicolor", 1, 1)
    assert got[11] == ("11 multicolour", 0, 0)
    assert got[12] == ("12", 0, 0)
    assert got[13] == ("13  Grey", 0, 3)
    assert got[14] == ("14 Multi Stripe", 1, 0)


FACT_DDL = ("dept_code string, plu bigint, colour string, store_number int, pcal_week_key int, "
            "store_company string, sales_units bigint, sales_value decimal(28,2), "
            "stock_units bigint, stock_value decimal(28,2)")


def test_unit_price_and_period_type_examples(spark):
    from decimal import Decimal as D
    fact = spark.createDataFrame([
        ("D", 1, "Red", 1, 101, "A", None, None, 10, D("170")),   # 17.0 >= 17 -> Regular
        ("D", 1, "Red", 2, 101, "A", None, None, 10, D("160")),   # 16.0 < 17 -> Markdown
        ("D", 1, "Red", 3, 101, "A", None, None, 0, D("5")),      # +inf -> Regular
        ("D", 1, "Red", 4, 101, "A", 2, D("40"), 0, D("0")),      # sales 20 -> Regular
        ("D", 1, "Red", 5, 101, "A", None, None, 0, D("0")),      # unknown -> Markdown
        ("D", 1, "Red", 6, 102, "A", 1, D("1"), 1, D("1")),       # promo week -> Promo
        ("D", 1, "Red", 7, 102, None, 1, D("30"), None, None),    # no company -> never Promo
    ], FACT_DDL)
    prices = spark.createDataFrame([("D", 1, "Red", D("20"))],
                                   "dept_code string, plu bigint, colour string, initial_retail_price decimal(18,2)")
    promos = spark.createDataFrame([("D", 1, "Red", "A", 102), ("D", 1, "Red", None, 102)],
                                   "dept_code string, plu bigint, colour string, store_company string, pcal_week_key int")
    f = enrich.unit_price_columns(fact.withColumn("option_id", option_id()))
    f = enrich.period_type_columns(f, enrich.option_facts(prices, promos), P)
    got = dict(rows(f, "store_number", "period_type"))
    assert got == {1: "Regular", 2: "Markdown", 3: "Regular", 4: "Regular", 5: "Markdown",
                   6: "Promo", 7: "Regular"}
    signs = dict(rows(f, "store_number", "price_sign"))
    assert signs[3] == 1 and signs[1] == 0


def test_expected_stores_and_coverage(spark):
    grades = spark.createDataFrame(
        [("D", i, "AAA", 1) for i in range(10)] + [("D", 100 + i, "BBB", 2) for i in range(6)]
        + [("D", 200 + i, "CCC", 3) for i in range(4)],
        "dept_code string, store_number int, store_company string, store_grade int")
    avail = spark.createDataFrame([(1, "Red", "AAA", 1), (1, "Red", "BBB", 1), (1, "Red", "CCC", 0),
                                   (2, "Red", "CCC", 0)],
                                  "plu bigint, colour string, store_company string, available int")
    og = spark.createDataFrame([("D", 1, "Red", 2), ("D", 2, "Red", 1)],
                               "dept_code string, plu bigint, colour string, option_grade int")
    exp = enrich.expected_stores(grades, avail, og, P)
    cov = dict(((p, (l, w)) for p, l, w in rows(enrich.coverage_thresholds(exp, og, P),
                                                 "plu", "launch_min", "week_min_stores")))
    e = dict(rows(exp, "plu", "expected_stores"))
    assert e[1] == pytest.approx(11.2) and e[2] is None
    assert cov[1] == (pytest.approx(6.72), pytest.approx(3.92))
    assert cov[2] == (None, None)


@pytest.mark.parametrize("group,season,launch,expected", [
    ("E", "B", 103, (104, 109)), ("W", "B", 120, (121, 126)), ("S", "B", 126, (0, 0)),
    ("Y", "A", None, (101, 126)), ("Y", "B", None, (0, 0)), (None, "B", 101, (102, 114)),
    ("E", "B", 1, (1, 6)), ("E", "B", 0, (0, 5)),
])
def test_selling_window_rules(spark, group, season, launch, expected):
    df = spark.createDataFrame([(launch, group, season)],
                               "launch int, merch_group string, merch_season_type string")
    lo, hi = (1, 26) if launch in (0, 1) else (101, 126)
    ws, we = windows.window_from_launch("launch", "merch_group", "merch_season_type", lo, hi, P)
    assert tuple(df.select(ws, we).first()) == expected


ROLLUP_DDL = ("dept_code string, plu bigint, colour string, pcal_week_key int, period_type string, "
              "store_grade int, rows bigint, units bigint, value bigint, stock bigint, "
              "in_stock bigint, any_stock bigint")


def test_gating_is_per_period_type_but_week_counts_together(spark):
    r = spark.createDataFrame([
        ("D", 1, "R", 105, "Promo", 1, 3, 30, 30, 0, 3, 3),
        ("D", 1, "R", 105, "Regular", 1, 3, 60, 60, 0, 3, 3),
    ], ROLLUP_DDL)
    consts = spark.createDataFrame([("D", 1, "R", 1, 5.0, 4.0)],
                                   "dept_code string, plu bigint, colour string, option_grade int, launch_min double, week_min_stores double")
    rc = windows.with_constants(r, consts)
    gated = windows.gated_weekly_sales(rc)
    assert {(t, e, u) for t, e, u in rows(gated, "period_type", "effective", "units")} == {
        ("Promo", 0, 0), ("Regular", 0, 0)}
    w = windows.option_weeks(rc)
    wins = spark.createDataFrame([("D", 1, "R", 101, 110, 101, 110)],
                                 "dept_code string, plu bigint, colour string, week_start int, week_end int, st_week_start int, st_week_end int")
    stats = windows.window_week_stats(w, wins)
    assert stats.first()["effective_weeks"] == 1


def test_average_sell_through_example(spark):
    r = spark.createDataFrame([
        ("D", 1, "R", 101, "Regular", 1, 5, 10, 10, 30, 5, 5),
        ("D", 1, "R", 102, "Markdown", 1, 5, 0, 0, 30, 5, 5),
        ("D", 1, "R", 103, "Regular", 1, 5, 15, 15, 15, 5, 5),
    ], ROLLUP_DDL)
    consts = spark.createDataFrame([("D", 1, "R", 1, 1.0, 1.0)],
                                   "dept_code string, plu bigint, colour string, option_grade int, launch_min double, week_min_stores double")
    w = windows.option_weeks(windows.with_constants(r, consts))
    wins = spark.createDataFrame([("D", 1, "R", 101, 103, 101, 103)],
                                 "dept_code string, plu bigint, colour string, week_start int, week_end int, st_week_start int, st_week_end int")
    assert windows.window_week_stats(w, wins).first()["avg_sell_through"] == pytest.approx(0.375)


def test_promo_factor_example(spark):
    m = spark.createDataFrame([("D", 1, "R", 60, 10, 90, 30)],
                              "dept_code string, plu bigint, colour string, promo_units_in_period bigint, "
                              "promo_store_weeks bigint, regular_units_in_period bigint, regular_store_weeks bigint")
    og = spark.createDataFrame([("D", 1, "R", 1)], "dept_code string, plu bigint, colour string, option_grade int")
    assert metrics.promo_factor(m, og).first()["promo_factor"] == pytest.approx(2.0)


def _metrics_row(spark, **over):
    from decimal import Decimal as D
    base = dict(dept_code="D", plu=1, colour="R", sales_units=100, sales_value=D("48"),
                in_stock_weeks=5, closing_stock_units=0, promo_start=0, promo_end=0,
                store_weeks=25, units_in_period=100, value_in_period=D("200"),
                promo_store_weeks=5, promo_units_in_period=40, promo_value_in_period=D("80"),
                regular_store_weeks=20, regular_units_in_period=60, regular_value_in_period=D("120"),
                eligible_store_weeks=25, eligible_units_in_period=100,
                eligible_value_in_period=D("200"), week_start=101, week_end=110)
    base.update(over)
    ddl = ("dept_code string, plu bigint, colour string, sales_units bigint, sales_value decimal(28,2), "
           "in_stock_weeks bigint, closing_stock_units bigint, promo_start int, promo_end int, "
           "store_weeks bigint, units_in_period bigint, value_in_period decimal(28,2), "
           "promo_store_weeks bigint, promo_units_in_period bigint, promo_value_in_period decimal(28,2), "
           "regular_store_weeks bigint, regular_units_in_period bigint, regular_value_in_period decimal(28,2), "
           "eligible_store_weeks bigint, eligible_units_in_period bigint, eligible_value_in_period decimal(28,2), "
           "week_start int, week_end int")
    return spark.createDataFrame([tuple(base[c.split()[0]] for c in ddl.split(", "))], ddl)


def _option_metrics(spark, grade=2, effective=5, markdown="-12.9", tv=False, **over):
    from decimal import Decimal as D
    row = _metrics_row(spark, **over)
    keys = row.select("dept_code", "plu", "colour")
    totals = row.select("dept_code", "plu", "colour", "sales_units", "sales_value", "in_stock_weeks",
                        "closing_stock_units", "promo_start", "promo_end")
    measures = row.drop("sales_units", "sales_value", "in_stock_weeks", "closing_stock_units",
                        "promo_start", "promo_end", "week_start", "week_end")
    wins = row.select("dept_code", "plu", "colour", "week_start", "week_end")
    stats = keys.withColumn("effective_weeks", F.lit(effective)).withColumn("avg_sell_through", F.lit(0.5))
    master = spark.createDataFrame(
        [("D", 1, "R", "n", str(grade), "s", "c", "pg", "st", D("20"), "B", "E", "N", "SS", 0.5, 1.25)],
        "dept_code string, plu bigint, colour string, sku_name string, store_grade string, "
        "subclass_code string, class_name string, price_group string, style_type string, "
        "initial_retail_price decimal(18,2), merch_season_type string, merch_group string, "
        "merch_type string, merch_to_season string, sales_margin double, vat double")
    grades = keys.withColumn("option_grade", F.lit(grade))
    ratios = spark.createDataFrame([("D", 1, 1.0, 1.0), ("D", 2, 1.6, 1.6), ("D", 3, 2.0, 2.0)],
                                   "dept_code string, grade int, unit_ratio double, value_ratio double")
    factor = spark.createDataFrame([("D", 2.0)], "dept_code string, promo_factor double")
    md = keys.withColumn("markdown_value", F.lit(D(markdown)).cast("decimal(28,2)"))
    tvs = keys if tv else keys.where(F.lit(False))
    return metrics.option_metrics(totals, measures, wins, stats, master, grades, ratios, factor,
                                  md, tvs, P).first()


def test_promo_adjustment_grade_ratio_markdown_and_exclusion(spark):
    m = _option_metrics(spark)
    assert m["promo_adjusted_ros"] == pytest.approx(3.2)
    assert m["ros_final"] == pytest.approx(2.0)
    assert m["md"] == 12 and m["md_ratio"] == pytest.approx(0.25)
    assert m["exclusion_code"] == 0
    assert m["ros_margin_value"] == pytest.approx(m["ros_value_final"] / 1.25 * 0.5)
    assert _option_metrics(spark, effective=4)["exclusion_code"] == 4
    assert _option_metrics(spark, tv=True)["exclusion_code"] == 3
    assert _option_metrics(spark, week_start=0, week_end=0, tv=True)["exclusion_code"] == 2


def test_class_and_department_tiers(spark):
    cpa = spark.createDataFrame([
        ("1-2-1", "A", 90.0, 0.0, 100.0, 0.0, 40.0, 50.0),
        ("1-1-1", "B", 90.0, 5.0, 100.0, 5.0, 40.0, 50.0),
        ("1-2-3", "C", 100.0, 0.0, 100.0, 0.0, 100.0, 100.0),
    ], "dept_code string, class_name string, sales_retail_act double, markdown_act double, "
       "sales_retail_ap double, markdown_ap double, inflows_act double, intake_ap double")
    hl = {r.class_name: r for r in scoring.class_tiers_hardline(cpa).collect()}
    assert hl["A"].perf == pytest.approx(0.125) and hl["A"].tier1 == 0.3
    cl = {r.class_name: r for r in scoring.class_tiers_clothing(cpa).collect()}
    assert cl["B"].perf == pytest.approx(-0.1) and (cl["B"].tier1, cl["B"].tier2) == (0.2, 0.5)
    st = {r.dept_code: r for r in scoring.sell_through_tiers(cpa).collect()}
    assert st["1-2-3"].perf == pytest.approx(100 / 99) and st["1-2-3"].tier1 == 0.4
    md = {r.dept_code: r for r in scoring.markdown_tiers(cpa).collect()}
    assert (md["1-1-1"].m1, md["1-1-1"].m2) == (0.6, 1.2)


def _ranked_input(spark, values, shares=(0.25, 0.5, 0.75)):
    return spark.createDataFrame(
        [("1-2-1", "C", f"o{i}", v, 0, *shares) for i, v in enumerate(values)],
        "dept_code string, class_name string, option string, ros_value_final double, "
        "exclusion_code int, tier1 double, tier2 double, tier3 double")


def test_rank_cutoffs_examples(spark):
    cuts = scoring.rank_cutoffs(_ranked_input(spark, [float(v) for v in range(10, 0, -1)]),
                                ["dept_code", "class_name"], "ros_value_final",
                                ["tier1", "tier2", "tier3"], "cut").first()
    assert (cuts.cut1, cuts.cut2, cuts.cut3) == (8.0, 6.0, 3.0)
    cuts = scoring.rank_cutoffs(_ranked_input(spark, [9.0, 4.0]), ["dept_code", "class_name"],
                                "ros_value_final", ["tier1", "tier2", "tier3"], "cut").first()
    assert (cuts.cut1, cuts.cut2, cuts.cut3) == (9.0, None, 4.0)


def test_rank_cutoffs_count_nulls_and_ignore_excluded(spark):
    df = _ranked_input(spark, [10.0, None, None, None]).unionByName(
        spark.createDataFrame([("1-2-1", "C", "x", 99.0, 4, 0.25, 0.5, 0.75)],
                              "dept_code string, class_name string, option string, ros_value_final double, "
                              "exclusion_code int, tier1 double, tier2 double, tier3 double"))
    cuts = scoring.rank_cutoffs(df, ["dept_code", "class_name"], "ros_value_final",
                                ["tier1", "tier2", "tier3"], "cut").first()
    assert (cuts.cut1, cuts.cut2, cuts.cut3) == (10.0, None, None)


def test_scores_and_labels(spark):
    df = spark.createDataFrame([(9.0, 9.0, None, 4.0), (4.0, 9.0, None, 4.0), (1.0, None, None, None)],
                               "v double, c1 double, c2 double, c3 double")
    from optiscore.functions.columns import score_against
    s = [r[0] for r in df.select(score_against("v", [F.col("c1"), F.col("c2"), F.col("c3")],
                                               (1.5, 1.0, 0.5))).collect()]
    assert s == [1.5, 0.5, None]
    from optiscore.functions.columns import clothing_label, hardline_label, hardline_total
    t = spark.createDataFrame([(1.5, 1.0, 0.0, "Y"), (1.5, 1.0, 0.0, "N")],
                              "r double, m double, s double, mt string")
    out = t.select(hardline_label(hardline_total("r", "m", "s", "mt"), "mt")).collect()
    assert [r[0] for r in out] == ["01_HIT", "02_MID"]
    c = spark.createDataFrame([(2.5,), (2.0,), (1.0,), (None,)], "t double")
    assert [r[0] for r in c.select(clothing_label("t")).collect()] == ["01_HIT", "02_MID", "03_KIT", "03_KIT"]


def test_markdown_cutoffs_and_scores(spark):
    pc = spark.createDataFrame(
        [("1-1-1", f"o{i}", "NonY", md, 100.0, md / 100.0, 0) for i, md in enumerate([0, 10, 20])],
        "dept_code string, option string, peer_group string, md bigint, sales_value double, "
        "md_ratio double, exclusion_code int")
    tiers = spark.createDataFrame([("1-1-1", 0.0, 0.6, 1.2)], "dept_code string, perf double, m1 double, m2 double")
    cuts = scoring.markdown_thresholds(pc, tiers)
    c = cuts.first()
    assert (c.md_cut1, c.md_cut2) == (pytest.approx(0.06), pytest.approx(0.12))
    j = pc.join(cuts, ["dept_code", "peer_group"])
    r = F.col("md_ratio")
    score = (F.when(r == 0, 1.0).when(r <= F.col("md_cut1"), 1.0).when(r <= F.col("md_cut2"), 0.5)
             .otherwise(0.0))
    assert [x[0] for x in j.orderBy("md").select(score).collect()] == [1.0, 0.5, 0.0]
    # The saved model's threshold rescoring reverses the test.
    eff = spark.createDataFrame([("1-1-1", "peer", "NonY", "MD", 1, 0.06, None, 0.06),
                                 ("1-1-1", "peer", "NonY", "MD", 2, 0.12, None, 0.12)],
                                "dept_code string, edit_level string, group_key string, metric string, "
                                "tier int, computed double, manual double, effective double")
    summ = pc.select("dept_code", "option", F.lit("K").alias("class_name"), F.lit("N").alias("merch_type"),
                     F.lit(None).cast("double").alias("ros_value_final"),
                     F.lit(None).cast("double").alias("avg_sell_through"),
                     F.col("md_ratio").alias("md_pct_sls"), F.lit(0.0).alias("ros_score"),
                     F.lit(0.0).alias("md_score"), F.lit(0.0).alias("sell_through_score"),
                     F.lit(0.0).alias("total_score"), F.lit("").alias("label"))
    out = overrides.rescore_clothing(summ, eff).orderBy("md_pct_sls")
    assert [x.md_score for x in out.collect()] == [0.0, 1.0, 1.0]


def test_manual_cutoffs_replace_only_when_non_negative(spark):
    cls = spark.createDataFrame([("1-2-1", "C", 5.0, 5.0, 5.0, 5.0, 1.0, 1.0)],
                                "dept_code string, class_name string, ros_v_tier1 double, ros_v_tier2 double, "
                                "ros_v_tier3 double, ros_m_tier1 double, ros_m_tier2 double, ros_m_tier3 double")
    peer = spark.createDataFrame([], "dept_code string, peer_group string, st_tier1 double, st_tier2 double, "
                                     "md_tier1 double, md_tier2 double")
    edits = spark.createDataFrame([
        (1, "1-2-1", "class", "C", "ROS_V", 1, None, "2026-01-01 00:00:00"),
        (2, "1-2-1", "class", "C", "ROS_V", 2, -1.0, "2026-01-01 00:00:00"),
        (3, "1-2-1", "class", "C", "ROS_V", 3, 0.0, "2026-01-01 00:00:00"),
        (4, "1-2-1", "class", "C", "ROS_M", 1, 9.0, "2026-01-01 00:00:00"),
        (5, "1-2-1", "class", "C", "ROS_M", 1, 7.0, "2026-01-02 00:00:00"),
        (6, "1-2-1", "class", "Nope", "ROS_M", 1, 7.0, "2026-01-02 00:00:00"),
    ], "edit_id bigint, dept_code string, edit_level string, group_key string, metric string, "
       "tier int, manual_value double, edited_at string").withColumn("edited_at", F.to_timestamp("edited_at"))
    eff = overrides.threshold_overrides(cls, peer, edits)
    got = {(m, t): e for m, t, e in rows(eff, "metric", "tier", "effective")}
    assert got[("ROS_V", 1)] == 5.0 and got[("ROS_V", 2)] == 5.0 and got[("ROS_V", 3)] == 0.0
    assert got[("ROS_M", 1)] == 7.0
    assert eff.count() == 6


def test_item_overrides_match_exactly_and_never_reinclude(spark):
    m = spark.createDataFrame([("D", "1 Red", 0, 1), ("D", "2 Blue", 4, 1), ("D", "3 Grey", 0, 1)],
                              "dept_code string, option string, exclusion_code int, multi int")
    edits = spark.createDataFrame([("D", "1 Red", 1, None), ("D", "1 Red", 0, 0), ("D", "2 Blue", 0, 1),
                                   ("D", "3 grey", 1, 0), ("D", "3 Grey ", 1, 0)],
                                  "dept_code string, option string, item_exclusion int, multi_overwrite int")
    got = {o: (c, mu) for o, c, mu in rows(overrides.item_overrides_apply(m, edits), "option",
                                            "exclusion_code", "multi")}
    assert got == {"1 Red": (1, 0), "2 Blue": (4, 1), "3 Grey": (0, 1)}
