"""Toxicity on made-up texts: held-out documents, long texts and odd rows."""

import pickle
import random

import pytest

from optiscore.llm import toxicity
from optiscore.llm.quality_model import held_out

SCHEMA = "doc_id long, text string, score string, label string, key int, held_out int"
INSULTS = ["blockhead", "nitwit", "scoundrel", "dunce"]


def made_up(rng, toxic, words=120):
    """Invented words; toxic texts have mild insults strewn in."""
    text = [rng.choice("ka lo mi tes ran dol ver".split()) + rng.choice("ta ri no sum pel gor".split()) + rng.choice(
        ["", "s", "ing"]) for _ in range(words)]
    for _ in range(4 if toxic else 0):
        text.insert(rng.randrange(len(text)), rng.choice(INSULTS))
    return " ".join(text)


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(3)
    rows = [(i, made_up(rng, i % 5 == 0, rng.choice([40, 120, 400])), i % 5 == 0) for i in range(900)]
    docs = spark.createDataFrame([(i, t, "x", "y", 1, 2) for i, t, _ in rows], SCHEMA).repartition(3)
    labels = spark.createDataFrame([(i, int(y), 0) for i, _, y in rows] + [(5, None, 0), (10**6, 1, 0)],
                                   "doc_id long, toxic int, text int")
    return docs, labels


@pytest.fixture(scope="module")
def model(corpus):
    return toxicity.train(*corpus)


def test_held_out_documents_are_told_apart(corpus, model):
    rows = toxicity.score_documents(corpus[0], model).where("held_out").collect()
    toxic = [r for r in rows if r.doc_id % 5 == 0]
    assert len(rows) > 200 and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7) for r in rows)
    assert sum(r.predicted for r in toxic) > 0.9 * len(toxic)
    assert sum(r.predicted for r in rows if r.doc_id % 5) < 0.01 * len(rows)


def test_held_out_labels_are_not_learnt(corpus, model):
    docs, labels = corpus
    other = labels.selectExpr("doc_id", "CASE WHEN crc32(CAST(doc_id AS STRING)) % 3 = 1 THEN 1 - toxic ELSE toxic END AS toxic")
    again = toxicity.train(docs.repartition(7), other)
    assert (again.toxic, again.ordinary) == (model.toxic, model.ordinary) and (again.weights == model.weights).all()
    assert labels.where(held_out("doc_id")).count() > 200


def test_whole_texts_are_compared(model, monkeypatch):
    rng = random.Random(8)
    text = "é" + made_up(rng, False, 3000) + " " + made_up(rng, True, 3000)
    assert b"".join(w for some in toxicity._windows(text.encode()) for w in some) == text.encode()
    whole = model.measures(text)
    monkeypatch.setattr(toxicity, "PIECE_BYTES", 1000)
    assert b"".join(w for some in toxicity._windows(text.encode()) for w in some) == text.encode()
    assert (model.measures(text) == whole).all()
    assert b"".join(w for some in toxicity._windows(b"x" * 2500) for w in some) == b"x" * 2500


def test_odd_rows_and_missing_labels(spark, corpus, model):
    odd = spark.createDataFrame([(1, None, "", "", 0, 0), (2, "", "", "", 0, 0), (None, "dunce", "", "", 0, 0),
                                 (3, " \n", "", "", 0, 0), (3, " \n", "", "", 0, 0)], SCHEMA)
    rows = toxicity.score_documents(odd, model).collect()
    scores = {r.doc_id: r.score for r in rows}
    assert len(rows) == 5 and scores[1] == scores[2] < 0.7
    untaught = toxicity.train(corpus[0], corpus[1].limit(0))
    assert {r.score for r in toxicity.score_documents(odd, pickle.loads(pickle.dumps(untaught))).collect()} == {0.5}
    assert toxicity.score_documents(odd.limit(0), model).count() == 0
