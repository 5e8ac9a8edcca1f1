"""The whole corpus pipeline on small texts made up for these tests."""

import random

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, kept string, key string"


def save(spark, folder, documents, labels):
    spark.createDataFrame(documents, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_clean_documents_stay_and_copies_and_junk_go(spark, tmp_out):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(500)]

    def prose():
        return "\n".join(" ".join(rng.choices(vocabulary, k=12)).capitalize() + "." for _ in range(10))

    texts = {i: prose() for i in range(90)}
    junk = {i: " ".join(f"{w}#$" for w in rng.choices(vocabulary, k=80)) for i in range(100, 160)}
    shared = prose()
    passages = {200: texts[0] + "\n" + shared, 201: prose() + "\n" + shared}
    odd = {300: None, 301: "", 302: " \n ", 303: texts[5]}
    rows = [(i, t, None, None, None, "x", None) for part in (texts, junk, passages, odd) for i, t in part.items()]
    rows += [rows[7], (None, prose(), "en", "a", 1, None, "x")]
    save(spark, tmp_out, rows, [(i, 1, 0) for i in texts] + [(i, 0, None) for i in junk] + [(303, None, None)])

    packed = corpus_pipeline.run(spark, tmp_out).collect()
    tokens = {r.doc_id: r.doc_tokens for r in packed}
    assert set(texts) | {200, 201} <= set(tokens)
    assert not set(tokens) & (set(junk) | set(odd))
    # The row that came twice is packed once, and the one without an id stays.
    starts = [r.doc_id for r in packed if r.start == 0]
    assert starts.count(7) == 1 and starts.count(None) == 1
    # Half of each of these stands in an earlier document, and is cut.
    assert max(tokens[200], tokens[201]) < 1.3 * tokens[0]


def test_empty_tables_give_an_empty_result(spark, tmp_out):
    save(spark, tmp_out, [], [])
    assert corpus_pipeline.run(spark, tmp_out).count() == 0
