"""Spelling variants against a comparison of all pairs of words made up for the test."""

import random
import re
from collections import Counter

from optiscore.llm import spelling

SCHEMA = "text string, word string, n int, keys string"


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def expected(texts):
    words = Counter()
    for text in texts:
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        words.update(w for w in re.findall("[A-Za-zÀ-ÿ]+", lowered) if len(w) >= 7)
    words = {w: n for w, n in words.items() if n >= 2}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 10 * words[w] else None
    rows = set()
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(near[w]), words[form[w]] if form[w] else None))
    return rows


def made_up_texts():
    rng = random.Random(2)
    stems = ["".join(rng.choices("abcé", k=rng.randint(6, 9))) for _ in range(150)]
    texts = [" ".join(rng.choices(stems, k=80)) for _ in range(20)]
    # A chain: the rarest word leads to the most frequent one by way of a third.
    texts.append("painting " * 400 + "paintin-" * 30 + "paintix, paintix paintinx paintinx ")
    texts.append("counter " * 40 + "kounter kounter bounter bounter counterr counterr " + "COUNTER Élan×Élan ÉlanÉlan ÉlanÉlan")
    return texts + [None, "", "--", texts[0], texts[0]]


def test_variants_match_a_comparison_of_all_pairs(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, "x", 1, "y") for t in texts], SCHEMA).repartition(3)
    rows = spelling.group_variants(docs).select("word", "form", "root", "n", "n_near", "form_n").collect()
    want = expected(texts)
    assert len(rows) == len(want) and set(map(tuple, rows)) == want
    assert sum(r.form is not None for r in rows) >= 5 and any(r.form not in (None, r.root) for r in rows)


def test_texts_are_cut_between_words(monkeypatch, spark):
    monkeypatch.setattr(spelling, "PIECE_CHARS", 5)
    text = "firstword secondword,firstword " * 9
    assert "".join(spelling._pieces(text)) == text
    assert Counter(w for p in spelling._pieces(text) for w in spelling.RUN.findall(p)) == Counter(spelling.RUN.findall(text))


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], SCHEMA)).count() == 0
    assert spelling.group_variants(spark.createDataFrame([(None, "", 1, "")], SCHEMA)).count() == 0
