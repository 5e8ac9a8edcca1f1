"""A quality classifier whose every decision can be read from tables.

The score of a text is a sum of table entries: one per feature, and one per
chosen pair of features (a generalised additive model with pairwise
interactions).  Cyclic boosting learns the tables: shallow trees are fitted to
the remaining error, one feature after the other, each adding a small step.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

# Labelled rows used for fitting, at most; chosen by a hash of the key.
MAX_TRAINING_ROWS = 20_000

FEATURES = ("log_words", "word_length", "symbols", "capitals", "digits", "marks", "separators", "distinct_words",
            "stuttered_words", "distinct_lines", "words_per_line", "odd_endings")


def features(text: str | None) -> tuple[float, ...]:
    """Measures of a text's form, in the order of FEATURES; zeros without words."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    n = len(words)
    if not n:
        return (0.0,) * len(FEATURES)
    count = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    lines = [x for x in data.split(b"\n") if x.strip()]
    visible = max(len(data) - int(count[[9, 10, 11, 12, 13, 32]].sum()), 1)
    letters = max(int(count[65:91].sum() + count[97:123].sum()), 1)
    stutter = sum(map(bytes.__eq__, words, words[1:]))
    return (np.log1p(n), visible / n, count[list(b"#*$%&<>@^~_=+\\{}[]")].sum() / n, count[65:91].sum() / letters,
            count[48:58].sum() / visible, count[list(b"!?")].sum() / n, count[list(b"|/")].sum() / n,
            len(set(words)) / n, stutter / n, len(set(lines)) / len(lines), n / len(lines),
            sum(x.rstrip()[-1:] not in b".!?:;\"')" for x in lines) / len(lines))


def feature_table(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key and x, the features of the whole text, for every row of ``docs``."""
    def run(batches):
        for batch in batches:
            x = np.array([features(t.as_py()) for t in batch.column(1)], np.float64).reshape(-1, len(FEATURES))
            offsets = np.arange(0, x.size + 1, len(FEATURES), dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), pa.array(x.ravel()))], ["key", "x"])

    slim = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = slim.schema["key"].dataType.simpleString()
    return slim.mapInArrow(run, f"key {kind}, x array<double>").withColumnRenamed("key", key)


@dataclass
class TableModel:
    """Cut points per feature, and one table per feature and per pair."""

    base: float
    cuts: list[np.ndarray]
    tables: list[np.ndarray]
    coarse: list[np.ndarray]
    pairs: list[tuple[int, int]]
    grids: list[np.ndarray]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the label 1 for each row of features."""
        total = np.full(len(x), self.base)
        for j, (cut, table) in enumerate(zip(self.cuts, self.tables)):
            total += table[np.searchsorted(cut, x[:, j], side="right")]
        for (a, b), grid in zip(self.pairs, self.grids):
            total += grid[np.searchsorted(self.coarse[a], x[:, a], side="right"),
                          np.searchsorted(self.coarse[b], x[:, b], side="right")]
        return 1 / (1 + np.exp(-total))


def _split(error: np.ndarray, weight: np.ndarray, ridge: float) -> tuple[float, int]:
    """Gain and place of the best cut through histogram sums."""
    e, w = np.cumsum(error)[:-1], np.cumsum(weight)[:-1]
    if not len(e):
        return 0.0, 0
    all_e, all_w = error.sum(), weight.sum()
    gain = e * e / (w + ridge) + (all_e - e) ** 2 / (all_w - w + ridge) - all_e ** 2 / (all_w + ridge)
    at = int(np.argmax(gain))
    return float(gain[at]), at + 1


def _tree(error: np.ndarray, weight: np.ndarray, ridge: float) -> np.ndarray:
    """Steps of a tree with up to three leaves over the bins of one feature."""
    cuts = [0, len(error)]
    for _ in range(2):
        found = [(*_split(error[a:b], weight[a:b], ridge), a) for a, b in zip(cuts, cuts[1:])]
        gain, at, a = max(found)
        if gain <= 0:
            break
        cuts = sorted({*cuts, a + at})
    out = np.zeros(len(error))
    for a, b in zip(cuts, cuts[1:]):
        out[a:b] = error[a:b].sum() / (weight[a:b].sum() + ridge)
    return out


def _grid_tree(error: np.ndarray, weight: np.ndarray, ridge: float) -> tuple[float, np.ndarray]:
    """Gain and steps of a tree that cuts one feature, then the other on each side."""
    best = (0.0, np.zeros(error.shape))
    for turn in (False, True):
        e, w = (error.T, weight.T) if turn else (error, weight)
        for cut in range(1, len(e)):
            gain, out = 0.0, np.zeros(e.shape)
            for rows in (slice(0, cut), slice(cut, None)):
                side_e, side_w = e[rows].sum(0), w[rows].sum(0)
                _, at = _split(side_e, side_w, ridge)
                for columns in (slice(0, at), slice(at, None)):
                    step_e, step_w = side_e[columns].sum(), side_w[columns].sum()
                    gain += step_e ** 2 / (step_w + ridge)
                    out[rows, columns] = step_e / (step_w + ridge)
            if gain > best[0]:
                best = gain, out.T if turn else out
    return best


def fit(x: np.ndarray, y: np.ndarray, bins: int = 32, pair_bins: int = 8, n_pairs: int = 6, rounds: int = 150,
        step: float = 0.15, ridge: float = 5.0) -> TableModel:
    """Learn the tables from features x and labels y (0 or 1).

    Single features are boosted first; the pairs that explain most of what they
    leave are boosted after.  Without rows every text scores one half; with one
    class only, all scores lean to it.
    """
    def cut_points(column, n):
        if not len(column):
            return np.zeros(0)
        return np.unique(np.quantile(column, np.arange(1, n) / n))

    n_features = x.shape[1]
    cuts = [cut_points(x[:, j], bins) for j in range(n_features)]
    coarse = [cut_points(x[:, j], pair_bins) for j in range(n_features)]
    tables = [np.zeros(len(c) + 1) for c in cuts]
    rate = (y.sum() + 1) / (len(y) + 2)
    model = TableModel(float(np.log(rate / (1 - rate))), cuts, tables, coarse, [], [])
    if not len(y):
        return model
    fine = [np.searchsorted(c, x[:, j], side="right") for j, c in enumerate(cuts)]
    rough = [np.searchsorted(c, x[:, j], side="right") for j, c in enumerate(coarse)]
    total = np.full(len(y), model.base)

    def left():
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for j in range(n_features):
            error, weight = left()
            size = len(tables[j])
            change = step * _tree(np.bincount(fine[j], error, size), np.bincount(fine[j], weight, size), ridge)
            tables[j] += change
            total += change[fine[j]]

    def grid(a, b):
        shape = len(coarse[a]) + 1, len(coarse[b]) + 1
        cell = rough[a] * shape[1] + rough[b]
        error, weight = left()
        return _grid_tree(*(np.bincount(cell, v, shape[0] * shape[1]).reshape(shape) for v in (error, weight)), ridge)

    gains = sorted(((grid(a, b)[0], a, b) for a, b in combinations(range(n_features), 2)), reverse=True)
    model.pairs = [(a, b) for _, a, b in gains[:n_pairs]]
    model.grids = [np.zeros((len(coarse[a]) + 1, len(coarse[b]) + 1)) for a, b in model.pairs]
    for _ in range(rounds // 5):
        for k, (a, b) in enumerate(model.pairs):
            change = step * grid(a, b)[1]
            model.grids[k] += change
            total += change[rough[a], rough[b]]
    return model


def held_out(key: str):
    """Every third document by checksum of its key, never used for fitting."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text",
          max_rows: int = MAX_TRAINING_ROWS) -> TableModel:
    """Fit a model to labelled documents that are not held out, ``max_rows`` at most."""
    chosen = (labels.select(F.col(key).alias("key"), F.col(label).cast("double").alias("label"))
              .where(F.col("label").isNotNull() & ~held_out("key")).orderBy(F.xxhash64("key"), "key").limit(max_rows))
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    labelled = texts.join(F.broadcast(chosen), "key").select(F.struct("key", "label").alias("key"), "text")
    rows = feature_table(labelled, "key", "text").collect()
    rows.sort(key=lambda r: tuple(r["key"]))
    x = np.array([r["x"] for r in rows], np.float64).reshape(-1, len(FEATURES))
    return fit(x, np.array([r["key"]["label"] for r in rows], np.float64))


def score_documents(docs: DataFrame, model: TableModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Quality score of every document.

    Returns key, held_out, score (0 to 1, higher: label 1 likelier) and predicted.
    A null text counts as empty and is scored like any other; repeated rows get
    equal scores.  The text is read in place, never shuffled.
    """
    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score_texts(batch.column(1), model))],
                                             ["key", "score"])

    slim = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = slim.schema["key"].dataType.simpleString()
    scored = slim.mapInArrow(run, f"key {kind}, score double").withColumnRenamed("key", key)
    return scored.select(key, held_out(key).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def score_texts(texts: pa.Array, model: TableModel) -> np.ndarray:
    x = np.array([features(t.as_py()) for t in texts], np.float64)
    return model.score(x.reshape(-1, len(FEATURES)))


def keep_good(docs: DataFrame, model: TableModel, text: str = "text", least: float = 0.5) -> DataFrame:
    """Rows of ``docs``, all columns, whose text scores ``least`` or more."""
    at = docs.columns.index(text)

    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array(score_texts(batch.column(at), model) >= least))

    return docs.mapInArrow(run, docs.schema)
