"""Line-first cleaning of documents, in built-in column expressions only.

Every line is judged by itself; failing lines are removed, and a document that
loses too much of its text that way, or that is too short or too repetitive as
a whole, is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

# Interface texts that crawlers pick up around an article.
BOILERPLATE = (
    "accept all cookies", "we use cookies", "cookie policy", "privacy policy",
    "terms of use", "terms of service", "enable javascript", "skip to content",
    "sign up for our newsletter", "subscribe to our newsletter", "click here to",
    "share on facebook", "share on twitter", "back to top", "log in to continue",
)


@dataclass(frozen=True)
class LineRules:
    """Thresholds; shares are of the line's words unless said otherwise."""

    max_symbol_words: float = 0.2      # words that hold one of # * $ % & | < >
    max_shouted_words: float = 0.5     # words that end in !! or ??
    max_menu_words: float = 0.2        # separators standing alone: | > » · • /
    boilerplate_max_words: int = 25    # longer lines only mention the phrase
    max_lost_words: float = 0.5        # share of a document's words
    min_words: int = 50
    max_repeated_percent: int = 50     # words inside repeated 3-word windows


def split_words(text: Column) -> Column:
    """Words of a text: runs of anything but blanks, tabs and line ends."""
    return F.array_remove(F.split(text, BLANKS), "")


def repeated_words(words: str) -> Column:
    """Words of array column ``words`` in 3-word windows that occur twice or more.

    Equal windows stand side by side once sorted by hash; every word that one of
    them covers counts once.  Texts without a repeated window skip the sort.
    """
    return F.expr(f"""
        aggregate(
          transform(
            array(transform(sequence(0, greatest(size({words}) - 3, 0)), i -> xxhash64(
                get({words}, i), get({words}, i + 1), get({words}, i + 2)))),
            hashes -> if(size({words}) < 4 or size(array_distinct(hashes)) = size(hashes), 0L,
              aggregate(
                transform(
                  array(sort_array(transform(hashes, (h, i) -> struct(h as h, i as i)))),
                  s -> sort_array(transform(
                    filter(s, (x, k) -> x.h = get(s, k + 1).h or (k > 0 and x.h = get(s, k - 1).h)),
                    x -> x.i))),
                0L,
                (acc, at) -> acc + aggregate(
                  transform(at, (p, k) -> least(3, coalesce(get(at, k + 1) - p, 3))),
                  0L, (a, covered) -> a + covered)))),
          0L, (acc, n) -> acc + n)""")


def failing_line(line: Column, rules: LineRules, boilerplate: bool = True) -> Column:
    """Whether a line breaks the punctuation, menu or boilerplate rule.

    Words are counted only in lines that have what a rule looks for.  Without
    ``boilerplate`` lines are taken to have no interface text.
    """
    words = F.greatest(F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(1))

    def too_many(pattern: str, share: float) -> Column:
        return line.rlike(pattern) & (F.regexp_count(line, F.lit(pattern)) > share * words)

    failing = (too_many(r"[#*$%&|<>][^\x20\x09-\x0D]*", rules.max_symbol_words)
               | too_many(r"[!?]{2,}(?=[\x20\x09-\x0D]|$)", rules.max_shouted_words)
               | too_many(r"[|>»·•/](?<![^\x20\x09-\x0D].)(?![^\x20\x09-\x0D])", rules.max_menu_words))
    if not boilerplate:
        return failing
    return failing | (F.lower(line).rlike("|".join(BOILERPLATE)) & (words <= rules.boilerplate_max_words))


def apply_line_rules(docs: DataFrame, rules: LineRules = LineRules(), key: str = "doc_id",
                     text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Measures, cleaned text and verdict of every document.

    Returns key, the columns named in ``keep``, clean_text, n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, n_lost_words, base_failed and kept.
    A null or blank text has no words and is rejected.  Rows are judged one by
    one, so repeated rows get the same verdict and nothing is shuffled.
    """
    others = [key, *[c for c in keep if c != key]]
    base = docs.select(F.struct(*others).alias("row"), F.coalesce(text, F.lit("")).alias("text"))
    split = base.select("*", split_words(F.col("text")).alias("words"), F.split("text", "\n").alias("lines"),
                        F.lower("text").alias("lower"))
    # Most documents have no interface text, which one plain search tells for all their lines.
    boilerplate = reduce(Column.__or__, [F.contains(F.col("lower"), F.lit(phrase)) for phrase in BOILERPLATE])
    judged = split.withColumn("good", F.when(boilerplate, F.filter("lines", lambda x: ~failing_line(x, rules)))
                              .otherwise(F.filter("lines", lambda x: ~failing_line(x, rules, boilerplate=False))))
    measured = judged.select(
        "row", F.array_join("good", "\n").alias("clean_text"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.filter("lines", lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("worded"),
        repeated_words("words").alias("n_repeat_words"))
    lost = F.col("n_words") - F.regexp_count("clean_text", F.lit(r"[^\x20\x09-\x0D]+"))
    counted = measured.select(
        "row", "clean_text", "n_words", "word_chars", "n_symbols",
        (F.size("worded") - F.size(F.array_distinct("worded"))).cast("long").alias("n_dup_lines"), "n_repeat_words",
        lost.alias("n_lost_words"),
        ((F.col("n_words") < rules.min_words)
         | (100 * F.col("n_repeat_words") > rules.max_repeated_percent * F.col("n_words"))).alias("base_failed"))
    kept = ~F.col("base_failed") & (F.col("n_lost_words") <= rules.max_lost_words * F.col("n_words"))
    result = F.struct(*[c for c in counted.columns if c != "row"], kept.alias("kept"))
    # Filters on the verdict stop at a generated column.  Pushed further down, they
    # would compute it anew for each measure that it is made of.
    return counted.select("row.*", F.inline(F.array(result)))
