"""Toxicity by compression: what toxic writing compresses better than ordinary writing does.

Two zstandard dictionaries are trained on labelled documents.  Both hold the words
that all of them use most; one adds the words that are typical of toxic documents,
the other those typical of ordinary ones.  A text is cut into short windows, and every
window is compressed with either dictionary.  Windows that the toxic dictionary makes
several bytes shorter point to toxic passages, so that these count also in a long and
otherwise harmless text.  How many of them, by how many bytes, make a text toxic is
calibrated on the labelled documents.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

from optiscore.llm.quality_model import held_out
from optiscore.session import materialize

# Labelled rows used for training, at most; chosen by a hash of the key.
MAX_TRAINING_ROWS = 20_000
COMMON_WORDS = 4000          # in both dictionaries
TYPICAL_WORDS = 1000         # of one class, at most
LEAST_EVIDENCE = 4.0         # standard errors between a word's shares in both classes
WINDOW = 64                  # bytes, extended to the end of a word
PIECE_BYTES = 1 << 19        # of a text compressed at a time
SAVINGS = 7                  # bytes saved in a window that are told apart

WORD = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def _lowered(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass").lower()


def _windows(data: bytes):
    """The text in windows that end after a blank, a bounded number at a time.

    Where windows end does not depend on how the text is split for that.
    """
    start = 0
    while start < len(data):
        part = data[start:start + PIECE_BYTES]
        ends = np.flatnonzero(np.frombuffer(part, np.uint8) <= 32) + 1
        if start + len(part) == len(data) or not len(ends):
            ends = np.append(ends, len(part))
        least = np.arange(WINDOW - start % WINDOW, ends[-1] + 1, WINDOW)
        cuts = np.unique(ends[np.searchsorted(ends, least)]).tolist()
        if start + len(part) == len(data) and cuts[-1:] != [len(part)] or not cuts:
            cuts.append(int(ends[-1]))
        yield [part[a:b] for a, b in zip([0, *cuts], cuts)]
        start += cuts[-1]


@dataclass
class ToxicityModel:
    """Contents of both dictionaries and the weights of the calibration."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray

    def __post_init__(self):
        self._compressors = None

    def __getstate__(self):
        return self.ordinary, self.toxic, self.weights

    def __setstate__(self, state):
        self.ordinary, self.toxic, self.weights = state
        self._compressors = None

    def savings(self, windows: list[bytes]) -> np.ndarray:
        """Bytes by which the toxic dictionary makes each window shorter than the other."""
        if self._compressors is None:
            form = zstandard.ZstdCompressionParameters.from_level(
                6, source_size=WINDOW, dict_size=len(self.toxic), write_content_size=False, write_checksum=False,
                write_dict_id=False)
            self._compressors = [zstandard.ZstdCompressor(compression_params=form, dict_data=zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)) for content in (self.ordinary, self.toxic)]
        # zstandard stores what shrinks by less than a few bytes as it is.  A lead that
        # both dictionaries hold shrinks by more, so that all lengths can be compared.
        lead = self.ordinary[-32:]
        sizes = np.fromiter(map(len, windows), np.uint64, len(windows)) + np.uint64(len(lead))
        places = np.stack([np.cumsum(sizes) - sizes, sizes], 1).tobytes()
        joined = zstandard.BufferWithSegments(b"".join([lead + w for w in windows]), places)
        ordinary, toxic = (np.fromiter(map(len, c.multi_compress_to_buffer(joined)), np.int64, len(windows))
                           for c in self._compressors)
        return ordinary - toxic

    def measures(self, text: str | None) -> np.ndarray:
        """How many windows save one byte or more, two or more and so on, and their shares."""
        counts = np.zeros(SAVINGS + 1)
        for windows in _windows(_lowered(text)):
            counts += np.bincount(np.clip(self.savings(windows), 0, SAVINGS), minlength=SAVINGS + 1)
        reached = counts[::-1].cumsum()[::-1]
        return np.concatenate([np.log1p(reached[1:]), 10 * reached[1:] / max(reached[0], 1), [np.log1p(reached[0]), 1]])

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-self.measures(text) @ self.weights)))


def calibrate(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression of labels y on measures x, by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights))
        weights += np.linalg.solve(curve, x.T @ (y - p) - ridge * weights)
    return weights


def typical_words(labelled: DataFrame) -> DataFrame:
    """word, its number of documents and z, the evidence that toxic ones use it more.

    z is the difference in log odds of standing in a toxic and in an ordinary document,
    in standard errors.
    """
    def run(batches):
        for batch in batches:
            words = [{"", *(w.decode("utf-8", "replace") for w in WORD.findall(_lowered(t.as_py())))}
                     for t in batch.column(1)]
            label = np.repeat(batch.column(0).to_numpy(), [len(w) for w in words])
            yield pa.RecordBatch.from_arrays([pa.array([w for some in words for w in some]), pa.array(label)],
                                             ["word", "label"])

    counts = materialize(labelled.select("label", "text").mapInArrow(run, "word string, label double").groupBy(
        "word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("ordinary")), "typical-words")
    # The empty word stands in every document.
    every = counts.where("word = ''").first() or {"toxic": 0.0, "ordinary": 0.0}
    a, b = F.col("toxic") + 0.5, F.col("ordinary") + 0.5
    odds = F.log(a / (every["toxic"] - a + 1)) - F.log(b / (every["ordinary"] - b + 1))
    return counts.where("word <> ''").select(
        "word", (F.col("toxic") + F.col("ordinary")).alias("n"), (odds / F.sqrt(1 / a + 1 / b)).alias("z"))


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id", text: str = "text",
          max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Train dictionaries and calibration on labelled documents that are not held out, ``max_rows`` at most."""
    chosen = (labels.select(F.col(key).alias("key"), F.col(label).cast("double").alias("label"))
              .where(F.col("label").isNotNull() & ~held_out("key")).orderBy(F.xxhash64("key"), "key").limit(max_rows))
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    labelled = materialize(texts.join(F.broadcast(chosen), "key").select("key", "label", "text"), "labelled")
    words = typical_words(labelled)

    def content(some: DataFrame, order, most: int) -> bytes:
        return b"".join(r["word"].encode() + b" " for r in reversed(some.orderBy(order, "word").limit(most).collect()))

    common = content(words.where(F.abs("z") < LEAST_EVIDENCE), F.desc("n"), COMMON_WORDS)
    ordinary = content(words.where(F.col("z") <= -LEAST_EVIDENCE), F.asc("z"), TYPICAL_WORDS)
    toxic = content(words.where(F.col("z") >= LEAST_EVIDENCE), F.desc("z"), TYPICAL_WORDS)
    # Distances within a dictionary cost bytes too.  Common words end both at equal
    # distances, so that ordinary text takes the same length with either.
    size = max(len(ordinary), len(toxic))
    model = ToxicityModel(ordinary.rjust(size) + common, toxic.rjust(size) + common, np.zeros(2 * SAVINGS + 2))

    def run(batches):
        for batch in batches:
            x = np.array([model.measures(t.as_py()) for t in batch.column(2)]).reshape(-1, 2 * SAVINGS + 2)
            ends = np.arange(0, x.size + 1, x.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.ListArray.from_arrays(ends, pa.array(x.ravel()))],
                ["key", "label", "x"])

    kind = labelled.schema["key"].dataType.simpleString()
    rows = labelled.mapInArrow(run, f"key {kind}, label double, x array<double>").collect()
    if rows:
        rows.sort(key=lambda r: (r["key"], r["x"]))
        model.weights = calibrate(np.array([r["x"] for r in rows]), np.array([r["label"] for r in rows]))
    return model


def score_documents(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text",
                    least: float = 0.7) -> DataFrame:
    """Toxicity of every document: key, held_out, score (0 to 1) and predicted (score of ``least`` or more).

    The whole text is compared, in place and window by window.  A null text counts as
    empty and is scored like any other; equal texts get equal scores.  Without labelled
    documents every score is one half.
    """
    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([model.score(t.as_py()) for t in batch.column(1)], pa.float64())],
                ["key", "score"])

    slim = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = slim.schema["key"].dataType.simpleString()
    scored = slim.mapInArrow(run, f"key {kind}, score double").withColumnRenamed("key", key)
    return scored.select(key, held_out(key).alias("held_out"), "score",
                         (F.col("score") >= least).cast("int").alias("predicted"))
