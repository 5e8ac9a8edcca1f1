"""Groups of spelling variants: which rare words are likely slips of a common one.

Two words are near if one inserted, deleted or replaced letter turns one into the
other.  Comparing all words is out of the question, and so is listing every edit
of a word over a full alphabet.  Letters are therefore hashed to a few symbols
first: near words have reduced words that are equal or one edit apart, and a
reduced word has few such edits.  They are joined with the reduced vocabulary,
and what meets is verified on the words themselves.

Each edit is listed from one of its two ends only (deletions from the longer word,
replacements from the smaller symbol), which finds every pair once.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from optiscore.session import materialize

RUN = re.compile("[A-Za-zÀ-ÿ]+")
GAP = re.compile("[^A-Za-zÀ-ÿ]")
MIN_LETTERS = 7
MIN_COUNT = 2
FORM_RATIO = 10              # a form is at least so many times as frequent
PIECE_CHARS = 1 << 20        # of a text split into words at a time
HELD_WORDS = 100_000         # counted within a task before they are passed on
WORDS_AT_ONCE = 2_000        # reduced together; bounds the table of their edits

_BASE = 0x9E3779B97F4A7C15


def _pieces(text: str):
    """The text in pieces of bounded length that end between words."""
    start = 0
    while start < len(text):
        gap = GAP.search(text, start + PIECE_CHARS)
        end = gap.start() if gap else len(text)
        yield text[start:end]
        start = end


def count_words(docs: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS,
                min_count: int = MIN_COUNT) -> DataFrame:
    """word and n, its occurrences in all texts, for words long and frequent enough.

    A word is a maximal run of Latin letters (up to U+00FF) in which only A to Z are
    lower-cased.  Null and empty texts have none.
    """
    def run(batches):
        seen: Counter = Counter()

        def flush():
            out = pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(seen.values(), pa.int64())],
                                             ["word", "n"])
            seen.clear()
            return out

        for batch in batches:
            for value in batch.column(0):
                for piece in _pieces(value.as_py() or ""):
                    lowered = piece.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
                    seen.update(w for w in RUN.findall(lowered) if len(w) >= min_letters)
                    if len(seen) > HELD_WORDS:
                        yield flush()
        yield flush()

    counts = docs.select(F.col(text).alias("text")).mapInArrow(run, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def reduced_edits(words: list[str], symbols: int, edits: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of words of one length, reduced to ``symbols`` symbols, and of their edits.

    Returns the hashes word by word, the reduced word itself first, and how many
    each word has.  Edits are deletions, and replacements by a larger symbol.
    """
    size = len(words[0])
    letters = np.array(words, f"U{size}").view(np.uint32).reshape(len(words), size).astype(np.uint64)
    symbol = (letters * np.uint64(2654435761) >> np.uint64(13)) % np.uint64(symbols)
    power = np.array([pow(_BASE, i, 1 << 64) for i in range(size)], np.uint64)
    value = (symbol + np.uint64(1)) * power
    whole = value.sum(1)
    if not edits:
        return whole, np.ones(len(words), np.int64)
    # Letters behind a deleted one move up a place.
    moved = np.zeros_like(value)
    moved[:, :-1] = (symbol[:, 1:] + np.uint64(1)) * power[:-1]
    deleted = value.cumsum(1) - value + moved[:, ::-1].cumsum(1)[:, ::-1]
    new = np.ones(symbol.shape, bool)
    new[:, 1:] = symbol[:, 1:] != symbol[:, :-1]
    others = np.arange(symbols, dtype=np.uint64)
    replaced = whole[:, None, None] + (others - symbol[:, :, None]) * power[:, None]
    larger = others > symbol[:, :, None]
    hashes = np.hstack([whole[:, None], deleted, replaced.reshape(len(words), -1)])
    listed = np.hstack([np.ones((len(words), 1), bool), new, larger.reshape(len(words), -1)])
    return hashes[listed], listed.sum(1)


def _with_keys(words: DataFrame, symbols: int, edits: bool) -> DataFrame:
    """``words`` with the hashes of their reduced forms in ``keys``."""
    def run(batches):
        for batch in batches:
            word, n = batch.column(0), batch.column(1)
            sizes = np.array([len(w) for w in word.to_pylist()], np.int64)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                for at in range(0, len(rows), WORDS_AT_ONCE):
                    some = pa.array(rows[at:at + WORDS_AT_ONCE])
                    hashes, counts = reduced_edits(word.take(some).to_pylist(), symbols, edits)
                    ends = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
                    yield pa.RecordBatch.from_arrays(
                        [word.take(some), n.take(some), pa.ListArray.from_arrays(ends, pa.array(hashes.view(np.int64)))],
                        ["word", "n", "keys"])

    return words.select("word", "n").mapInArrow(run, "word string, n long, keys array<long>")


def near_words(words: DataFrame, symbols: int) -> DataFrame:
    """Every pair of near words in both directions: word, n, other, other_n."""
    edits = _with_keys(words, symbols, True).select("word", "n", F.posexplode("keys").alias("place", "key"))
    reduced = _with_keys(words, symbols, False).select(
        F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("keys")[0].alias("key"))
    # Words with equal reduced forms meet from both sides.
    once = (F.col("place") > 0) | (F.col("word") < F.col("other"))
    pairs = edits.join(reduced, (edits["key"] == reduced["key"]) & once
                       & (F.levenshtein("word", "other", 1) == 1)).select("word", "n", "other", "other_n")
    both = F.array(F.struct("word", "n", "other", "other_n"),
                   F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"),
                            F.col("word").alias("other"), F.col("n").alias("other_n")))
    return pairs.select(F.inline(both))


def _roots(forms: DataFrame) -> DataFrame:
    """word and root for words with a form: the last one on following forms.

    Each pass doubles the steps taken.  A form is several times as frequent as its
    word, so chains are short and cannot return to their start.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = materialize(roots.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return roots


def group_variants(docs: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                   ratio: int = FORM_RATIO) -> DataFrame:
    """The word that each word of the texts is probably a variant of.

    Returns word, n, n_near (near words), form (the near word of largest n, ties: the
    smallest, if at least ``ratio`` times as frequent), form_n and root (forms followed
    to the last; the word itself without one).  Repeated rows count again; null and
    empty texts and other columns do not matter; without words the result is empty.
    """
    words = materialize(count_words(docs, text, min_letters, min_count), "words")
    # Symbols grow with the vocabulary, so that few words share a reduced form.
    symbols = max(4, int(np.ceil((2 * words.count()) ** (1 / max(min_letters, 1)))))
    best = F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word")))
    near = near_words(words, symbols).groupBy("word").agg(
        F.count("*").alias("n_near"), best.alias("best"), F.first("n").alias("n"))
    is_form = -F.col("best.n") >= ratio * F.col("n")
    near = materialize(near.select("word", "n_near", F.when(is_form, F.col("best.word")).alias("form"),
                                   F.when(is_form, -F.col("best.n")).alias("form_n")), "near-words")
    roots = _roots(near.where("form IS NOT NULL"))
    return (words.join(near, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
