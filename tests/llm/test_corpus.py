"""Corpus operators against brute force, on small texts made up for these tests."""

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from optiscore.llm import (fingerprints, licenses, packing, quality_model, quality_rules, repeats, sharding, simhash,
                           subword, warc)

SCHEMA = "doc_id long, text string, lang string, shard int, key string, bucket int"


def made_up_texts():
    """Null, empty and blank texts, copies, near copies, shared passages, one long text."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeäß日", k=rng.randint(1, 9))) for _ in range(300)]

    def prose(n):
        return " ".join(rng.choices(vocabulary, k=n)) + "."

    shared, base = prose(40), prose(120)
    near = base.split(" ")
    near[60] = "changed"
    return [None, "", " \n\t ", "one", base, base, " ".join(near), prose(30) + "\n" + shared + " " + prose(20),
            shared, prose(3000) + shared, shared + "\n" + shared, prose(200), "A b C", "a B c",
            "All rights reserved.\nLicensed under the Apache License, Version 2.0."]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Columns that operators use as names of their own must not disturb them.
    return spark.createDataFrame([(i, t, None, 1, "x", 2) for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_are_even_gapless_and_reproducible(docs, none, texts):
    rows = sharding.assign_shards(docs, 4).collect()
    assert sorted(r.place for r in rows) == list(range(len(texts)))
    assert all((r.shard, r.slot) == (r.place % 4, r.place // 4) for r in rows)
    assert {r.doc_id: r.size for r in rows} == {i: len((t or "").encode()) + 16 for i, t in texts.items()}
    assert sorted(rows) == sorted(sharding.assign_shards(docs.repartition(5), 4).collect())
    assert sharding.assign_shards(none, 4).count() == 0


def test_cut_texts_keep_whole_characters_and_other_columns(spark):
    # Made-up passages; some characters stand across the ends of the repeat.
    rng = random.Random(9)
    passage = "".join(rng.choices("abc é日", k=150))
    rows = [(1, "\ufffd" + passage + "日 end", "p", 1), (2, "x日" + passage[1:] + "é\ufffd", "q", 2), (3, passage, None, 3),
            (4, None, "r", 4), (None, passage, "s", 5), (5, "", "t", 6)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, key string, row long")
    kept = repeats.drop_repeats(docs)
    assert kept.columns == docs.columns and kept.dtypes == docs.dtypes
    got = {r.row: tuple(r)[:3] for r in kept.collect()}
    assert got == {1: rows[0][:3], 2: (2, "x日é\ufffd", "q"), 4: (4, None, "r"), 5: (None, passage, "s"), 6: (5, "", "t")}


@pytest.mark.parametrize("n", [1, 2, 7, 1000])
def test_permutation_reaches_every_place_once(spark, n):
    rows = spark.range(n).select(sharding.permuted("id", n, 3).alias("p")).collect()
    assert sorted(r.p for r in rows) == list(range(n))


def test_repeats_match_a_search_of_all_strings(docs, none, texts):
    seen, want = set(), {}
    for i, text in texts.items():
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(data[at:at + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want[i] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()}
    assert got == want and sum(w[1] for w in want.values()) > 1000
    assert repeats.remove_repeats(none).count() == 0


def test_repeated_rows_of_one_document_keep_their_text(docs):
    twice = docs.where("doc_id = 11").unionByName(docs.where("doc_id = 11"))
    assert [r.n_removed for r in repeats.remove_repeats(twice).collect()] == [0, 0]


def test_near_duplicates_match_all_pairs(docs, none, texts):
    prints = {i: simhash.fingerprint(t) for i, t in texts.items()}
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", root[i]) for i in prints}
    assert root[5] == 4 and root[13] == 12 and root[2] == 0
    assert simhash.near_duplicates(none).count() == 0


def test_bit_sliced_pairs_match_plain_distances():
    rng = np.random.default_rng(2)
    values = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    for i in range(100, 300):     # chains of one changed bit
        values[i] = values[i - 10] ^ np.uint64(1 << int(rng.integers(64)))
    group = np.sort(rng.integers(0, 4, 300))
    want = {(i, j) for i in range(300) for j in range(i + 1, 300)
            if group[i] == group[j] and (int(values[i]) ^ int(values[j])).bit_count() <= 3}
    got = {(int(i), int(j)) for a, b in simhash.close_pairs(values, group, 3) for i, j in zip(a, b)}
    assert got == want and want


def test_licenses(docs, none):
    rows = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    found = rows[14]
    assert (found.n_words, found.n_base, found.first_word, found.base_labels) == (11, 1, 0, "reserved")
    assert found.labels == "apache,reserved" and found.score == 1
    assert rows[0].n_words == 0 and rows[0].labels == "" and rows[0].score == 0
    assert licenses.scan_licenses(none).count() == 0


def test_notices_need_the_threshold_of_their_words(spark):
    notice = [("ten", "a b c d e f g h i j")]
    lines = spark.createDataFrame([(1, "j i h g f e d c b zz"), (2, "a b c d e f g h zz yy"), (3, None)],
                                  "doc_id long, text string")
    assert [(r.doc_id, r.share) for r in licenses.find_notices(lines, notice, 0.9).collect()] == [(1, 0.9)]


def test_notices_are_found_across_line_ends_and_not_in_scattered_words(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\n"
           "of this software and associated documentation files, to deal in the Software")
    bsd = ("# Redistribution and use in source and binary forms, with or without\n"
           "# modification, are permitted provided that the following conditions are met:")
    scattered = " ".join(w + " filler" * 400 for w in "released under the mit license".split())
    made = {1: mit, 2: bsd, 3: scattered, 4: scattered + " Released under the terms of the\nMIT License",
            # The notice at every distance from the start, so that it crosses each kind of edge.
            **{10 + n: "word " * n + mit for n in range(100)}}
    table = spark.createDataFrame(list(made.items()), "doc_id long, text string")
    labels = {r.doc_id: r.labels for r in licenses.scan_licenses(table).collect()}
    assert labels == {i: {2: "bsd", 3: ""}.get(i, "mit") for i in made}
    places = {r.doc_id: r.word for r in licenses.find_notices(table).where("share = 1").collect()}
    assert places[1] == 0 and places[4] == 5 * 401 and all(places[10 + n] == n for n in range(100))


def test_notices_match_a_check_of_every_place(spark):
    # Made-up notices and texts over few words, so that many places nearly match.
    rng = random.Random(12)
    notices = [("one", "a b c d e f g h i j"), ("two", "a a c x y"), ("three", "h g f e d c b a")]
    made = {i: rng.choices("abcdefghijxyz" + "z" * (i % 20), k=rng.randint(0, 90)) for i in range(150)}
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in made.items()], "doc_id long, text string")
    found = licenses.find_notices(table, notices, 0.75).collect()
    want = {}
    for i, words in made.items():
        for n, (_, text) in enumerate(notices):
            whole, reach = {*text.split()}, max(2 * len(text.split()), 20)
            shares = [len(whole & {*words[at:at + reach]}) / len(whole) for at, w in enumerate(words) if w in whole]
            if shares and max(shares) >= 0.75:
                want[i, n] = max(shares)
    got = {}
    for r in found:
        got[r.doc_id, r.notice] = max(r.share, got.get((r.doc_id, r.notice), 0))
    assert got == want and len(want) > 100


def test_licenses_with_similar_notices_are_told_apart(spark):
    free = ("This {} is free software: you can redistribute it and/or modify it under the terms of the "
            "GNU {}General Public License as published by the Free Software Foundation")
    made = {1: free.format("program", ""), 2: free.format("library", "Lesser "), 3: free.format("program", "Affero "),
            4: "Attribution-ShareAlike 4.0 International", 5: "Attribution 4.0 International share alike"}
    rows = licenses.scan_licenses(spark.createDataFrame(list(made.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.labels for r in rows} == {1: "gpl", 2: "gpl,lgpl", 3: "agpl,gpl", 4: "cc-by-sa", 5: ""}


def test_archives_go_where_spark_writes():
    assert warc.storage_uri("s3a://bucket/a/b") == "s3://bucket/a/b"
    assert {warc.storage_uri(x) for x in ("file:/tmp/x", "/tmp/x", "hdfs://n/x")} == {"file:/tmp/x", "/tmp/x", "hdfs://n/x"}


def test_more_archives_than_tasks(spark, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 2000)
    pages = spark.range(200).selectExpr("id AS page_id", "'u' AS url", "repeat(CAST(id % 50 AS STRING), 40) AS html")
    rows = warc.archive_pages(pages.repartition(2)).collect()
    assert {(r.page_id, r.refers_to) for r in rows} == {(i, i % 50 if i >= 50 else None) for i in range(200)}


def test_pages_survive_the_archives(spark):
    pages = {1: "<p>ü</p>", 2: None, 3: "<p>ü</p>", 4: "", 5: "x" * 70_000}
    table = spark.createDataFrame([(i, None if i == 5 else f"http://h/{i}\n", h) for i, h in pages.items()],
                                  "page_id long, url string, html string")
    rows = {r.page_id: r for r in warc.archive_pages(table).collect()}
    assert {i: r.refers_to for i, r in rows.items()} == {1: None, 2: None, 3: 1, 4: 2, 5: None}
    assert all(r.payload_digest == warc.digest((pages[i] or "").encode()) for i, r in rows.items())
    assert all(r.html == (pages[i] or "") for i, r in rows.items() if r.record_type == "response")


def test_packing_places_every_token_once(docs, none, texts):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    marked = {100: "<|endoftext|>", 101: "one <|endoftext|>two  <|endoftext|> three\n<|endoftext|> " + texts[9]}
    assert tokenizer.encode(marked[100], add_special_tokens=False).ids == [50256]
    texts = texts | marked
    more = docs.sparkSession.createDataFrame(list(marked.items()), "doc_id long, text string")
    rows = packing.pack_documents(docs.select("doc_id", "text").unionByName(more), file).collect()
    for i, text in texts.items():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert sum(r.length for r in pieces) == len(ids)
        assert all(zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32 for r in pieces)
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= packing.SEQUENCE
    assert packing.pack_documents(none, file).count() == 0


def test_parts_of_a_text_are_encoded_as_within_it(texts, monkeypatch):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, tokenizer = packing.Encoder(file), Tokenizer.from_file(file)
    monkeypatch.setattr(packing, "PART_CHARS", 3)
    for text in [*texts.values(), "a  b   c 's 'd\n e \t f", "x" * 50, " a", "a "]:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4")
        assert encoder.encode(text or "") == ids.tobytes()


def test_plan_places_each_length_as_often_as_it_occurs():
    histogram = {1: 5000, 7: 13, 900: 31, 1500: 40, 2048: 3}
    plan = packing.plan_packs(histogram, 2048)
    assert Counter(x for n, lengths in plan for x in lengths * n) == Counter(histogram)
    assert all(sum(lengths) <= 2048 for _, lengths in plan)


def plain_sketch(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").lower()) if w]
    hashes = set()
    for i in range(max(len(words) - 4, 1) if words else 0):
        value = 42
        for word in words[i:i + 5]:
            value = xxhash.xxh64_intdigest(word.encode(), value)
        hashes.add(value - (value >> 63 << 64))
    low = {h for h in hashes if h < fingerprints.CUT}
    return sorted(low or [min(hashes)] if hashes else [])


def test_sketches_match_plain_ones(spark, texts):
    rows = spark.createDataFrame([(i, t, texts.get(i + 1), "x") for i, t in texts.items()],
                                 "doc_id long, text string, other string, sketch string")
    for r in fingerprints.compare_texts(rows, "text", ["other"]).collect():
        one, other = plain_sketch(r.text), plain_sketch(r.other)
        assert (r.text_sketch, r.other_sketch) == (one, other)
        smaller = min(len(one), len(other))
        want = len({*one} & {*other}) / smaller if smaller else float(not one and not other)
        assert abs(r.near_other - want) < 1e-12


def test_short_texts_are_found_in_long_ones_and_sketches_merge(spark):
    rng = random.Random(6)
    words = [f"w{rng.randrange(10**6)}" for _ in range(3000)]
    rows = [(" ".join(words), " ".join(words[i:i + 12]), " ".join(words[i + 8:i + 20]), " ".join(words[i:i + 20]))
            for i in rng.sample(range(2900), 200)]
    table = fingerprints.compare_texts(spark.createDataFrame(rows, "long string, part string, next string, whole string"),
                                       "long", ["part", "next", "whole"])
    found = table.withColumn("merged", fingerprints.merge_sketches(F.col("part_sketch"), F.col("next_sketch"))).collect()
    assert sum(r.near_part for r in found) / len(found) > 0.9
    # Both parts together have all shingles of the whole passage.
    assert all(r.merged == r.whole_sketch for r in found)


def test_rules_measure_and_judge(spark, none):
    clean = " ".join(f"word{i}" for i in range(60)) + "."
    menu = "Home | News | Sport | Shop | Help | More | Jobs | About"
    made = {1: clean + "\n" + menu, 2: "\n".join([menu] * 8 + [clean]), 3: "x y z " * 30, 4: None, 5: clean}
    rows = {r.doc_id: r for r in quality_rules.apply_line_rules(
        spark.createDataFrame(list(made.items()), "doc_id long, text string")).collect()}
    assert {i: r.kept for i, r in rows.items()} == {1: True, 2: False, 3: False, 4: False, 5: True}
    assert rows[1].clean_text == clean and rows[5].clean_text == clean
    assert rows[2].n_dup_lines == 7 and rows[3].n_repeat_words == 90 and rows[4].n_words == 0
    assert quality_rules.apply_line_rules(none).count() == 0


def test_time_for_texts_without_blanks_grows_with_their_length_only(spark):
    docs = spark.createDataFrame([(1, "x" * 600_000 + "\n# | y")], "doc_id long, text string")
    began = time.monotonic()
    row, = quality_rules.apply_line_rules(docs).select("n_lost_words", F.length("clean_text").alias("left")).collect()
    assert (row.n_lost_words, row.left) == (3, 600_000) and time.monotonic() - began < 20


def test_rule_measures_match_plain_ones(spark):
    rng = random.Random(11)
    lines = ["", " \t", "a # b", "menu | more", "plain words stand here.", "plain words stand here.", "é日 <x>"]
    made = {i: "\n".join(" ".join(rng.choices(lines, k=rng.randint(1, 3))) for _ in range(rng.randint(0, 30)))
            for i in range(80)}
    # Columns that bear the names of measures stay apart from them.
    table = spark.createDataFrame([(i, t, i) for i, t in made.items()], "doc_id long, body string, words long")
    rows = quality_rules.apply_line_rules(table, text="body", keep=("words",)).where("n_words >= 0").collect()
    for r in rows:
        text = made[r.doc_id]
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        worded = [x for x in text.split("\n") if x.strip()]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(worded) - len({*worded}),
            len(covered), r.doc_id)
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
    assert len(rows) == len(made)


def test_quality_model_on_held_out_rows(spark):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(rng.randint(20, 80))]
        good = i % 3 > 0
        rows.append((i, " ".join(words if good else [w + "###" for w in words]), int(good)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_model.train(table.drop("quality"), table.drop("text"))
    scored = quality_model.score_documents(table, model).where("held_out").collect()
    assert len(scored) > 100 and all(r.predicted == int(r.doc_id % 3 > 0) for r in scored)
    assert quality_model.keep_good(table, model).columns == table.columns


def test_subwords_match_the_library_and_decode(docs, texts):
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(file, "rb") as source:
        pieces = subword.Pieces(source.read())
    same = sentencepiece_model_pb2.ModelProto.FromString(pieces.model)
    same.trainer_spec.model_type = subword.UNIGRAM
    for piece, score in zip(same.pieces, pieces.score):
        piece.score = float(score)
    library = SentencePieceProcessor(model_proto=same.SerializeToString())
    rows = subword.decode_documents(subword.encode_documents(docs, file), file).collect()
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.text == text
        want = library.encode(text)
        assert len(r.ids) == len(want) and np.isclose(pieces.score[r.ids].sum(), pieces.score[want].sum())


def test_empty_tables_and_repeated_rows(spark, docs, none):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    model = quality_model.train(none, none.withColumn("quality", none.bucket))
    assert warc.archive_pages(pages).count() == 0
    assert fingerprints.compare_texts(none, "text", ["key"]).count() == 0
    assert subword.decode_documents(subword.encode_documents(none, file), file).count() == 0
    assert quality_model.score_documents(none, model).count() == 0
    # A model that saw no label calls every text as likely good as bad.
    assert {r.score for r in quality_model.score_documents(docs, model).collect()} == {0.5}

    twice = docs.unionByName(docs)
    for result in (sharding.assign_shards(twice, 3), simhash.near_duplicates(twice),
                   fingerprints.compare_texts(twice, "text", ["key"]), quality_rules.apply_line_rules(twice),
                   licenses.scan_licenses(twice), repeats.remove_repeats(twice)):
        assert result.count() == 2 * docs.count()
