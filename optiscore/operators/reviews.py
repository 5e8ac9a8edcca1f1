"""Reviews around scoring runs: what changed between two of them, where sales
were left out, whether markdowns sold more, which planner edits take effect, and where
hits were out of stock."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import ScoringParams
from ..functions.columns import OPTION_KEYS, ratio, zero_if_null
from ..session import partitions_for
from ..sources.tables import Warehouse
from .extracts import _date_filter, day_to_week, week_labels, wh_dates
from .joins import key_join

# Days compared on each side of a price cut.
RESPONSE_DAYS = 28


def label_drift(before: DataFrame, after: DataFrame) -> DataFrame:
    """Options labelled differently in two saved summaries, excluded ones included.

    An option that only one of them holds has no row; the class is the later one.
    """
    def figures(summary, when):
        return [F.col(c).alias(f"{c}_{when}") for c in ("label", "total_score")]

    old = before.select("dept_code", "option", *figures(before, "before"))
    new = after.select("dept_code", "option", "class_name", *figures(after, "after"))
    return (new.join(old, ["dept_code", "option"]).where("label_before <> label_after")
            .select("dept_code", "class_name", "option", "label_before", "label_after",
                    "total_score_before", "total_score_after"))


def store_attributes(stores: DataFrame, history: DataFrame, day) -> DataFrame:
    """Company and format of every store on a day.

    The latest version valid by then counts (of several of one day, the last
    change); a store without one keeps what the store table says.
    """
    known = (history.where(F.col("valid_from") <= F.lit(day)).groupBy("store_number")
             .agg(F.max_by(F.struct("store_company", "store_format"),
                           F.struct("valid_from", "change_id")).alias("version")))
    current = F.struct("store_company", "store_format")
    return (stores.join(known, "store_number", "left")
            .select("store_number", F.coalesce("version", current).alias("version"))
            .select("store_number", F.col("version.store_company").alias("company"),
                    F.col("version.store_format").alias("format")))


def store_grade_moves(before: DataFrame, after: DataFrame, attributes_before: DataFrame,
                      attributes_after: DataFrame) -> DataFrame:
    """Grades of each department's stores in two periods; 0 where a store has none."""
    def named(df, keys, when):
        return df.select(*keys, *[F.col(c).alias(f"{c.removeprefix('store_')}_{when}")
                                  for c in df.columns if c not in keys])

    keys = ["dept_code", "store_number"]
    grades = [named(g.select(*keys, "store_grade"), keys, when)
              for g, when in ((before, "before"), (after, "after"))]
    both = grades[0].join(grades[1], keys, "full").fillna(0, ["grade_before", "grade_after"])
    for attributes, when in ((attributes_before, "before"), (attributes_after, "after")):
        both = both.join(named(attributes, ["store_number"], when), "store_number", "left")
    return both.select(*keys, "grade_before", "grade_after",
                       (F.col("grade_before") != F.col("grade_after")).alias("moved"),
                       "company_before", "company_after", "format_before", "format_after")


def sales_scoring_coverage(wh: Warehouse, skus: DataFrame, comparable: DataFrame,
                           qualifying: DataFrame, inventory: DataFrame,
                           p: ScoringParams) -> DataFrame:
    """Distinct till lines per department and fate: scored, or why they were left out.

    Lines are shuffled once, for counting each once, and summed per SKU, store
    and week; everything after works on those sums.
    """
    days = F.broadcast(day_to_week(wh.calendar, p))
    lines = wh.till.select("line_id", "sku", "store_number", "sale_date", "units", "retail_value", "net_value")
    lines = lines.join(days, lines.sale_date == days.cal_date, "left").drop("cal_date", "sale_date")
    keys = ["sku", "store_number", "pcal_week_key"]
    values = ["units", "retail_value", "net_value"]
    n = partitions_for(wh.spark, wh.till.count())
    once = lines.repartition(n, *keys).groupBy(*keys, "line_id").agg(*[F.max(v).alias(v) for v in values])

    def sums():
        return [F.sum(zero_if_null(v)).alias(v) for v in values]

    weekly = once.groupBy(*keys).agg(F.count(F.lit(1)).alias("lines"), *sums())
    options = skus.select("sku", *OPTION_KEYS, F.lit(True).alias("known"))
    places = [*OPTION_KEYS, "known", "store_number", "pcal_week_key"]
    facts = (weekly.join(options, "sku", "left").groupBy(*places)
             .agg(F.sum("lines").alias("lines"), *sums()))

    facts = facts.join(comparable.select("store_number", F.lit(True).alias("compared")), "store_number", "left")
    facts = key_join(facts, qualifying.select(*OPTION_KEYS, F.lit(True).alias("qualifies")), OPTION_KEYS)
    active = (inventory.join(F.broadcast(week_labels(wh.calendar, p)), ["pl_year", "pl_week"])
              .select(*OPTION_KEYS, "store_number", "pcal_week_key", F.lit(True).alias("active")))
    facts = key_join(facts, active, [*OPTION_KEYS, "store_number", "pcal_week_key"])
    fate = (F.when(F.col("known").isNull(), "unknown_sku")
            .when(F.col("pcal_week_key").isNull(), "outside_period")
            .when(F.col("compared").isNull(), "store_not_comparable")
            .when(F.col("qualifies").isNull(), "below_min_units")
            .when(F.col("active").isNull(), "inactive_row").otherwise("scored"))
    return (facts.groupBy("dept_code", fate.alias("fate"))
            .agg(F.sum("lines").alias("lines"), F.sum("units").cast("bigint").alias("units"),
                 *[F.sum(v).cast("decimal(28,2)").alias(v) for v in values[1:]]))


def markdown_response(wh: Warehouse, skus: DataFrame, p: ScoringParams) -> DataFrame:
    """Sales of each option in the four weeks before and after its head-office price cuts.

    Cuts whose weeks leave the period do not count.  Cuts meet the daily sales on
    (SKU, store, span of four weeks), which no busy product or store can overload;
    a cut's days lie in its own span and the two beside it.
    """
    first, last, _, _ = wh_dates(wh, p)
    day = F.col("effective_date")
    cuts = (wh.price_changes
            .where((F.col("change_type") == "HO") & (F.col("new_price") < F.col("old_price")))
            .where(_date_filter("effective_date", first, last))
            .where((F.date_sub(day, RESPONSE_DAYS) >= F.lit(first))
                   & (F.date_add(day, RESPONSE_DAYS - 1) <= F.lit(last)))
            .groupBy("sku", "store_number", "effective_date")
            .agg(F.count(F.lit(1)).alias("cuts"),
                 F.sum(zero_if_null("markdown_value")).alias("markdown_value")))

    def span(date):
        return F.floor(F.datediff(date, F.lit(first)) / RESPONSE_DAYS)

    place = ["sku", "store_number", "span"]
    keys = [*place, "sale_date"]
    n = partitions_for(wh.spark, wh.till.count() + 3 * wh.price_changes.count())
    cut_spans = (cuts.withColumn("beside", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))))
                 .select("sku", "store_number", (span("effective_date") + F.col("beside")).alias("span"),
                         "effective_date", "cuts").repartition(n, *place))
    daily = (wh.till.where(_date_filter("sale_date", first, last))
             .select("sku", "store_number", span("sale_date").alias("span"), "sale_date", "line_id", "units", "net_value")
             .repartition(n, *place)
             .groupBy(*keys, "line_id").agg(F.max("units").alias("units"), F.max("net_value").alias("net_value"))
             .groupBy(*keys).agg(F.sum("units").alias("units"), F.sum("net_value").alias("net_value")))
    # Merged, as Spark would judge the cuts by their small files and send them all to every executor.
    distance = F.datediff("sale_date", "effective_date")
    around = (daily.join(cut_spans.hint("merge"), place)
              .where(distance.between(-RESPONSE_DAYS, RESPONSE_DAYS - 1)).withColumn("after", distance >= 0))

    def side(value, after):
        return F.sum(F.when(F.col("after") == after, F.col(value) * F.col("cuts")))

    sales = (around.groupBy("sku")
             .agg(*[side(v, after).alias(f"{n}_{when}") for v, n in (("units", "units"), ("net_value", "net"))
                    for when, after in (("before", False), ("after", True))]))
    per_sku = (cuts.groupBy("sku").agg(F.sum("cuts").alias("cuts"), F.sum("markdown_value").alias("markdown_value"))
               .join(sales, "sku", "left").join(skus.select("sku", *OPTION_KEYS), "sku"))

    def total(name, kind):
        return F.sum(zero_if_null(name)).cast(kind).alias(name)

    return (per_sku.groupBy(*OPTION_KEYS)
            .agg(total("cuts", "bigint"), total("markdown_value", "decimal(28,2)"),
                 total("units_before", "bigint"), total("units_after", "bigint"),
                 total("net_before", "decimal(28,2)"), total("net_after", "decimal(28,2)"))
            .withColumn("uplift", F.when(F.col("units_before") > 0, ratio("units_after", "units_before"))))


def label_moves(before: DataFrame, after: DataFrame) -> DataFrame:
    """Options and their sales value per department and pair of labels in two scored tables."""
    new = after.select("dept_code", "option", F.col("label").alias("label_after"))
    return (before.select("dept_code", "option", F.col("label").alias("label_before"), "sales_value")
            .join(new, ["dept_code", "option"]).groupBy("dept_code", "label_before", "label_after")
            .agg(F.count(F.lit(1)).alias("options"), F.sum("sales_value").cast("decimal(38,2)").alias("sales_value")))


def _folded(name: str):
    return F.lower(F.trim(name)).alias("_folded")


def _with_suggestion(edits: DataFrame, targets: DataFrame, keys: list[str], target: str, effect) -> DataFrame:
    """Edits with ``effect``, or no_target and the closest of ``targets`` where theirs does not exist."""
    exact = targets.select(*keys, target).distinct().withColumn("_exists", F.lit(True))
    alike = targets.groupBy(*keys, _folded(target)).agg(F.min(target).alias("_alike"))
    found = edits.join(exact, [*keys, target], "left").withColumn("_folded", _folded(target))
    return (found.join(alike, [*keys, "_folded"], "left")
            .withColumn("effect", F.when(F.col("_exists"), effect).otherwise(F.lit("no_target")))
            .withColumn("suggestion", F.when(F.col("_exists").isNull(), F.col("_alike"))))


def planner_edit_audit(options: DataFrame, cutoffs: DataFrame, item_edits: DataFrame,
                       cutoff_edits: DataFrame) -> DataFrame:
    """What becomes of every planner edit: used, or why not, and what a misspelt one probably meant.

    ``options`` are a run's options, ``cutoffs`` its cut-off cells.  An edit whose
    option or cut-off does not exist (no_target) gets the existing name that differs
    only in case and outer blanks, the first of several.  Of several edits of a
    cut-off the last one counts (the others are replaced); edits without a usable value
    do nothing (no_value).
    """
    columns = ["source", "dept_code", "target", "planner", "edited_at", "effect", "suggestion"]
    # Null unless one side is true: an unknown value sets nothing.
    sets = (F.col("item_exclusion") == 1) | (F.col("multi_overwrite") == 0)
    items = _with_suggestion(item_edits, options, ["dept_code"], "option",
                             F.when(sets, F.lit("used")).otherwise(F.lit("no_value")))

    cell = ["dept_code", "edit_level", "metric", "tier"]
    order = F.struct("edited_at", "edit_id")
    last = cutoff_edits.groupBy(*cell, "group_key").agg(F.max(order).alias("_last"))
    ranked = cutoff_edits.join(last, [*cell, "group_key"])
    value = F.col("manual_value")
    changes = _with_suggestion(ranked, cutoffs, cell, "group_key",
                               F.when(order != F.col("_last"), F.lit("replaced"))
                               .when(value.isNull() | F.isnan(value) | (value < 0), F.lit("no_value"))
                               .otherwise(F.lit("used")))
    return (items.select(F.lit("item").alias("source"), "dept_code", F.col("option").alias("target"), *columns[3:])
            .unionByName(changes.select(F.lit("cutoff").alias("source"), "dept_code",
                                        F.col("group_key").alias("target"), *columns[3:])))


def due_stores(hits: DataFrame, availability: DataFrame, grades: DataFrame) -> DataFrame:
    """Every store meant to carry each of ``hits``: graded high enough, in a company where it is available."""
    companies = availability.where("available = 1").select("plu", "colour", "store_company")
    offered = key_join(hits, companies, ["plu", "colour"], "inner")
    return (offered.join(grades, ["dept_code", "store_company"])
            .where(F.col("store_grade") >= F.col("option_grade")))


def hit_stock_gaps(due: DataFrame, facts: DataFrame) -> DataFrame:
    """Selling weeks of hits in which a store meant to carry them had none, and the sales lost.

    A week is stocked if the store sold or held some; empty if it counted the option and
    had none; unseen without a count, which is not taken for zero stock.  Empty weeks cost
    the option's usual weekly sales in a store.
    """
    place = [*OPTION_KEYS, "store_number"]
    windows = due.select(*place, "week_start", "week_end")
    weeks = key_join(facts, windows, place, "inner").where(F.col("pcal_week_key").between(F.col("week_start"), F.col("week_end")))
    stocked = F.coalesce(F.col("sales_units") > 0, F.lit(False)) | F.coalesce(F.col("stock_units") > 0, F.lit(False))
    seen = weeks.groupBy(*place).agg(F.count(F.when(stocked, 1)).cast("int").alias("stocked_weeks"),
                                     F.count(F.when(~stocked & (F.col("stock_rows") > 0), 1)).cast("int").alias("empty_weeks"))
    rows = key_join(due, seen, place).fillna(0, ["stocked_weeks", "empty_weeks"])
    length = F.col("week_end") - F.col("week_start") + 1
    rows = rows.withColumn("unseen_weeks", (length - F.col("stocked_weeks") - F.col("empty_weeks")).cast("int"))
    return (rows.where("empty_weeks + unseen_weeks > 0")
            .select(*place, "stocked_weeks", "empty_weeks", "unseen_weeks",
                    (F.col("empty_weeks") * F.col("grade_ros")).alias("lost_units"),
                    (F.col("empty_weeks") * F.col("grade_ros_value")).alias("lost_value")))
