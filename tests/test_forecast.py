"""Hit forecasts on options made up for the test, whose early sales tell hits apart."""

import random

import pytest

from optiscore.operators import forecast

OPTIONS = ("dept_code string, plu long, colour string, option string, class_name string, week_start int, week_end int, "
           "initial_retail_price decimal(18,2), merch_type string, multi int, option_grade int")
ROLLUP = ("dept_code string, plu long, colour string, pcal_week_key int, period_type string, units long, "
          "value double, stock long, any_stock long")


@pytest.fixture(scope="module")
def run(spark):
    rng = random.Random(4)
    options, weeks, labels = [], [], []
    for plu in range(200):
        for colour in ("Red", None):
            hit = rng.random() < 0.3
            option = f"{plu} {colour}" if colour else str(plu)
            options.append(("1-2-3", plu, colour, option, f"class {plu % 4}", 1010, 1020, None, None, 0, plu % 4))
            labels.append(("1-2-3", option, "01_HIT" if hit else "03_KIT"))
            # Class 0 sells ten times as much; hits sell more than others of their class.
            base = (1000 if plu % 4 == 0 else 100) * (rng.uniform(1.5, 3) if hit else rng.uniform(0.5, 1.7))
            weeks += [("1-2-3", plu, colour, w, "Regular", int(base), float(int(base) * 5), 50, 20) for w in (1010, 1011)]
    short = ("1-2-3", 999, "Red", "999 Red", "class 1", 1010, 1011, None, "Y", 1, 1)
    unsold = ("1-2-3", 998, "Red", "998 Red", "class 9", 1010, 1020, None, "Y", 1, 1)
    return (spark.createDataFrame([*options, short, unsold], OPTIONS), weeks,
            spark.createDataFrame([*labels, ("1-2-3", "998 Red", "03_KIT")], "dept_code string, option string, label string"))


def judged(spark, run, folder, later=(), labels=None):
    early = forecast.early_figures(run[0], spark.createDataFrame([*run[1], *later], ROLLUP))
    rows = forecast.train(early, labels or run[2], folder).collect()
    return early, {r.option: r for r in rows}


def test_hits_are_told_apart_without_their_own_label_or_future(spark, run, tmp_out):
    early, rows = judged(spark, run, f"{tmp_out}/a")
    assert len(rows) == 401 and "999 Red" not in rows
    hits, others = ([r.hit_probability for r in rows.values() if r.is_hit == x] for x in (True, False))
    pairs = [(a > b) + (a == b) / 2 for a in hits for b in others]
    assert sum(pairs) / len(pairs) > 0.9
    assert abs(sum(hits + others) / len(rows) - len(hits) / len(rows)) < 0.05
    # What happens to a product later, and its labels, do not change how it is judged.
    flipped = run[2].selectExpr("dept_code", "option", "CASE WHEN option NOT IN ('7', '7 Red') THEN label "
                                "WHEN label = '01_HIT' THEN '03_KIT' ELSE '01_HIT' END AS label")
    later = [("1-2-3", 7, "Red", 1012, "Promo", 10**6, 1e6, 0, 20)]
    _, again = judged(spark, run, f"{tmp_out}/b", later, flipped)
    for option in ("7", "7 Red"):
        assert abs(again[option].hit_probability - rows[option].hit_probability) < 1e-9
    saved = {r.option: r.hit_probability for r in forecast.forecast(spark, f"{tmp_out}/a", early).collect()}
    assert saved.keys() == rows.keys() and all(0 <= p <= 1 for p in saved.values())


def test_no_options(spark, run, tmp_out):
    early = forecast.early_figures(run[0].limit(0), spark.createDataFrame(run[1], ROLLUP))
    assert forecast.train(early, run[2], f"{tmp_out}/none").count() == 0
