"""Removing long strings that occur earlier in the corpus, by suffix sorting.

A string of ``length`` bytes is removed wherever it starts after its first
occurrence.  Sorting a suffix for every byte would move many times the corpus,
so only anchored suffixes are sorted: in every string of ``length`` bytes, the
16 bytes with the smallest hash are its anchor.  Equal strings have equal
anchors at equal places, hence

1.  anchors are range-partitioned by their leading bytes, between splitters
    sampled from the corpus, and sorted within each bucket.  An anchor whose
    bytes occur once cannot belong to a repeat.  Where the whole surroundings of
    an anchor are equal too, all but the first occurrence are repeats;
2.  where surroundings differ, their strings are sorted by multikey quicksort,
    eight bytes a level, and equal neighbours are repeats of the first.

Splitters never part equal leading bytes, so equal strings always meet in one
bucket and no match is lost at a boundary.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from optiscore.session import materialize

LENGTH = 100
GRAM = 16
MAX_LENGTH = GRAM + 239      # places around an anchor are kept in eight bits
CHUNK_BYTES = 1 << 20        # of text handled at a time within a task
SAMPLED_DOCUMENTS = 2000     # for the splitters

_MIX = np.uint64(0xD6E8FEB86659FD93)
_BASE = 0x9E3779B97F4A7C15
_LOW = np.uint64(0xFFFFFFFF)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * _MIX
    x ^= x >> np.uint64(32)
    x *= _MIX
    return x ^ (x >> np.uint64(29))


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as a number in byte order."""
    x = np.concatenate([data, np.zeros(7, np.uint8)]).astype(np.uint64)
    for step in (1, 2, 4):
        x = (x[:-step] << np.uint64(8 * step)) | x[step:]
    return x


def _powers(n: int) -> np.ndarray:
    """1, b, b^2, ... modulo 2^64 for an odd b and its inverse."""
    out = np.empty((2, n), np.uint64)
    for row, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
        out[row] = np.uint64(base)
        out[row, 0] = 1
        np.multiply.accumulate(out[row], out=out[row])
    return out


def anchors(data: np.ndarray, ends: np.ndarray, length: int, powers: np.ndarray) -> dict[str, np.ndarray]:
    """Anchors of the strings of ``length`` bytes in texts stored end to end.

    ``first`` to ``last`` are the starts of the strings that share an anchor, all
    consecutive; ``surroundings`` hashes the bytes that they cover.
    """
    words = _words(data)
    n = len(data) - length + 1
    gram = _mixed(words[:-8] + _mixed(words[8:]) if len(words) > 8 else words[:0])
    best = (gram & ~_LOW) | np.arange(len(gram), dtype=np.uint64)
    width, size = length - GRAM + 1, 1
    while 2 * size <= width:
        best = np.minimum(best[:-size], best[size:])
        size *= 2
    if size < width:
        best = np.minimum(best[:size - width], best[width - size:])
    # Strings must not run from one text into the next.
    crossing = np.zeros(len(data) + 1, np.int32)
    starts = np.concatenate([[0], ends[:-1]])
    np.add.at(crossing, np.maximum(ends - length + 1, starts), 1)
    np.add.at(crossing, ends, -1)
    start = np.flatnonzero(np.cumsum(crossing[:n]) == 0)
    place = (best[start] & _LOW).astype(np.int64)
    new = np.flatnonzero(np.diff(place, prepend=-1))
    first, last = start[new], start[np.append(new[1:], len(start)) - 1] if len(new) else start[:0]
    place = place[new]
    code = _mixed(np.arange(1, 257, dtype=np.uint64))[data]
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(code * powers[0, :len(data)], dtype=np.uint64)])
    covered = (total[last + length] - total[first]) * powers[1, first]
    shape = ((place - first) << 8) | (last - first)
    return {"place": place, "first": first, "last": last, "lead": words[place], "gram": gram[place],
            "surroundings": _mixed(covered ^ _mixed(shape.astype(np.uint64)))}


def _chunks(batches, length: int):
    """Keys, offsets, bytes and ends of texts, about CHUNK_BYTES at a time.

    Longer texts come in pieces that overlap by length - 1 bytes, so that every
    string starts in exactly one piece.  Pieces are sorted by key and offset.
    """
    keys, offsets, texts, size = [], [], [], 0

    def chunk():
        order = np.lexsort((offsets, keys))
        parts = [texts[i] for i in order]
        return (np.array(keys, np.int64)[order], np.array(offsets, np.int64)[order],
                np.frombuffer(b"".join(parts), np.uint8), np.cumsum([len(t) for t in parts]))

    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            value = text.as_buffer()
            if value is None or key is None:
                continue
            for offset in range(0, max(value.size - length + 1, 0), CHUNK_BYTES):
                keys.append(key)
                offsets.append(offset)
                texts.append(value[offset:offset + CHUNK_BYTES + length - 1].to_pybytes())
                size += len(texts[-1])
                if size >= CHUNK_BYTES:
                    yield chunk()
                    keys, offsets, texts, size = [], [], [], 0
    if keys:
        yield chunk()


def _by_bucket(batches):
    """Rows sorted by their first column, one bucket at a time, as lists of arrays."""
    waiting = []
    for batch in batches:
        bucket = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1), len(bucket)]
        for a, b in zip(cuts, cuts[1:]):
            part = batch.slice(a, b - a)
            if waiting and waiting[0].column(0)[0] != part.column(0)[0]:
                yield pa.Table.from_batches(waiting)
                waiting = []
            if len(part):
                waiting.append(part)
    if waiting:
        yield pa.Table.from_batches(waiting)


def _table(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v) for v in columns.values()], list(columns))


def _after_first(new: np.ndarray, key: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which rows start after the first of their class; ``new`` marks the firsts.

    Rows of equal key and start belong to a repeated row of one document, and do
    not repeat each other.
    """
    head = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    return (key > key[head]) | ((key == key[head]) & (start > start[head]))


def _changes(*columns: np.ndarray) -> np.ndarray:
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return new


def _lead(words: np.ndarray) -> np.ndarray:
    """Leading bytes as a signed number in the same order."""
    return (words >> np.uint64(1)).astype(np.int64)


def _find_anchors(length: int, splitters: np.ndarray | None):
    """Anchors as rows (bucket, gram, surroundings, key, at); leads alone without splitters.

    ``at`` packs the first start, the anchor's distance from it and the number of
    further starts.  Of equal surroundings within a chunk only the first needs to
    be compared with the rest of the corpus; the others are known repeats, marked
    by a negative ``at`` and dealt out evenly, so that a passage found everywhere
    loads no bucket.
    """
    def run(batches):
        powers = _powers(2 * CHUNK_BYTES + 2 * length)
        for keys, offsets, data, ends in _chunks(batches, length):
            found = anchors(data, ends, length, powers)
            lead = _lead(found["lead"])
            if splitters is None:
                yield _table(lead=lead)
                continue
            text = np.searchsorted(ends, found["first"], side="right")
            start = found["first"] - np.concatenate([[0], ends])[text] + offsets[text]
            key, gram, around = keys[text], found["gram"], found["surroundings"]
            order = np.lexsort((around, gram))
            known = np.zeros(len(order), bool)
            known[order] = _after_first(_changes(gram[order], around[order]), key[order], start[order])
            bucket = np.searchsorted(splitters, lead, side="right")
            evenly = np.arange(len(order)) % (len(splitters) + 1)
            at = (start << 16) | ((found["place"] - found["first"]) << 8) | (found["last"] - found["first"])
            yield _table(bucket=np.where(known, evenly, bucket).astype(np.int32), gram=gram.view(np.int64),
                         surroundings=around.view(np.int64), key=key, at=np.where(known, ~at, at))
    return run


def _match_anchors(batches):
    """Rows (bucket, key, at): repeats with bucket -1, and what is still to compare.

    A bucket is sorted by anchor, surroundings, key and start.
    """
    for rows in _by_bucket(batches):
        bucket, gram, around, key, at = (c.to_numpy() for c in rows.columns)
        known = at < 0
        yield _table(bucket=np.full(known.sum(), -1, np.int32), key=key[known], at=~at[known])
        gram, around, key, at = gram[~known], around[~known], key[~known], at[~known]
        order = np.lexsort((at, key, around, gram))
        gram, around, key, at = gram[order], around[order], key[order], at[order]
        new = _changes(gram, around)
        again = _after_first(new, key, at >> 16)
        yield _table(bucket=np.full(again.sum(), -1, np.int32), key=key[again], at=at[again])
        anchor = np.cumsum(_changes(gram)) - 1
        variants = np.bincount(anchor, weights=new)[anchor] > 1 if len(anchor) else new
        open_ = new & variants
        yield _table(bucket=np.full(open_.sum(), bucket[0], np.int32), key=key[open_], at=at[open_])


def _cut_surroundings(length: int, splitters: np.ndarray):
    """Bytes around the anchors that are still to compare, by bucket."""
    def run(batches):
        for batch in batches:
            out = []
            for key, text, places in zip(*(batch.column(i) for i in range(3))):
                places = places.values
                if places is None:
                    continue
                data, at = text.as_buffer(), places.to_numpy()
                for value in at.tolist():
                    start, more = value >> 16, value & 255
                    out.append((key.as_py(), value, data[start:start + more + length].to_pybytes()))
            if out:
                keys, ats, texts = zip(*out)
                lead = [int.from_bytes(t[a >> 8 & 255:][:8], "big") >> 1 for a, t in zip(ats, texts)]
                bucket = np.searchsorted(splitters, np.array(lead, np.int64), side="right")
                yield _table(bucket=bucket.astype(np.int32), key=keys, at=ats, surroundings=texts)
    return run


def equal_strings(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices of ``starts`` whose strings occur more than once, and their classes.

    Multikey quicksort, one level for all groups at once: rows still tied are
    sorted by their next eight bytes, and those without an equal drop out.
    Classes come in byte order; rows of a class keep their order.
    """
    words = _words(data)
    rows, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for at in range(0, length, 8):
        word = words[starts[rows] + min(at, length - 8)]
        order = np.lexsort((word, group))
        rows, word, group = rows[order], word[order], group[order]
        group = np.cumsum(_changes(group, word)) - 1
        tied = np.bincount(group, minlength=1)[group] > 1
        rows, group = rows[tied], group[tied]
    return rows, group


def _match_strings(length: int):
    """Rows (key, start, stop): bytes of strings that occur earlier, bucket by bucket."""
    def run(batches):
        for rows in _by_bucket(batches):
            key, at = rows.column(1).to_numpy(), rows.column(2).to_numpy()
            order = np.lexsort((at, key))
            texts = rows.column(3).to_pylist()
            data = np.frombuffer(b"".join(texts[i] for i in order), np.uint8)
            key, at = key[order], at[order]
            count = (at & 255) + 1
            begin = np.cumsum(count + length - 1) - (count + length - 1)
            owner = np.repeat(np.arange(len(at)), count)
            step = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
            found, group = equal_strings(data, begin[owner] + step, length)
            start = (at[owner] >> 16) + step
            again = np.zeros(len(owner), bool)
            again[found] = _after_first(_changes(group), key[owner[found]], start[found])
            hit = np.flatnonzero(again)
            new = _changes(owner[hit], start[hit] - np.arange(len(hit)))
            first = hit[new]
            last = hit[np.append(np.flatnonzero(new)[1:], len(hit)) - 1] if len(hit) else first
            yield _table(key=key[owner[first]], start=start[first], stop=start[last] + length)
    return run


def _whole_characters(data: bytes, start: int, stop: int) -> bytes:
    """A part of a UTF-8 text without the characters that its ends cut in two."""
    while start < stop and data[start] & 0xC0 == 0x80:
        start += 1
    if stop < len(data) and data[stop] & 0xC0 == 0x80:
        stop -= 1
        while stop > start and data[stop] & 0xC0 == 0x80:
            stop -= 1
    return data[start:max(start, stop)]


def _cut_repeats(characters: bool):
    """What remains of each text once its spans are removed, in bytes or whole characters."""
    def run(batches):
        for batch in batches:
            sizes, removed, spans, kept = [], [], [], []
            for text, found in zip(batch.column(1), batch.column(3)):
                data = text.as_buffer()
                data = b"" if data is None else data.to_pybytes()
                gone = runs = 0
                sizes.append(len(data))
                if found.values is not None:
                    span = np.sort(found.values.to_numpy())
                    start, stop = span >> 32, np.maximum.accumulate(span & 0xFFFFFFFF)
                    new = np.ones(len(span), bool)
                    new[1:] = start[1:] > stop[:-1]
                    start, stop = start[new], stop[np.append(np.flatnonzero(new)[1:], len(span)) - 1]
                    parts = zip([0, *stop.tolist()], [*start.tolist(), len(data)])
                    gone, runs = int((stop - start).sum()), len(start)
                    data = b"".join([_whole_characters(data, a, b) if characters else data[a:b] for a, b in parts])
                removed.append(gone)
                spans.append(runs)
                kept.append(data)
            yield pa.RecordBatch.from_arrays(
                [batch.column(2), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                ["row", "n_bytes", "n_removed", "n_spans", "kept"])
    return run


def drop_repeats(docs: DataFrame, length: int = LENGTH, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` with earlier strings cut out of their text.

    Documents of which nothing is left are dropped; of characters that a cut
    parts, no half remains.  Other columns keep their values, and so do texts
    without repeats, null ones included.
    """
    others = F.struct(*[F.col(c) for c in docs.columns if c != text])
    row = F.struct(others.alias("others"), F.col(text).isNotNull().alias("has_text"))
    cut = _remove(docs, length, key, text, row, characters=True)
    rest = F.when(F.col("row.has_text"), F.col("kept").cast("string"))
    return (cut.where((F.col("n_removed") == 0) | (F.length("kept") > 0))
            .select(*[(rest if c == text else F.col("row.others").getField(c)).alias(c) for c in docs.columns]))


def remove_repeats(docs: DataFrame, length: int = LENGTH, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that starts earlier.

    Earlier means in a document with a smaller key (an integer), or further ahead
    in the same one; strings are judged on the texts as they came and never span
    documents.  Returns key, n_bytes, n_removed, n_spans (runs removed) and kept
    (the remaining bytes).  A null text counts as empty.  Rows that repeat a key
    are copies of one document and do not repeat each other; rows without a key
    are returned whole.
    """
    cut = _remove(docs, length, key, text, F.struct(F.col(key).cast("long").alias("key")), characters=False)
    return cut.select(F.col("row.key").alias(key), "n_bytes", "n_removed", "n_spans", "kept")


def _remove(docs: DataFrame, length: int, key: str, text: str, row: Column, characters: bool) -> DataFrame:
    """``row`` of every document, with n_bytes, n_removed, n_spans and kept."""
    if not GRAM < length <= MAX_LENGTH:
        raise ValueError(f"length must be {GRAM + 1} to {MAX_LENGTH}")
    spark = docs.sparkSession
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"), row.alias("row"))
    n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = min(1.0, SAMPLED_DOCUMENTS / max(texts.count(), 1))
    leads = texts.sample(share, seed=1).mapInArrow(_find_anchors(length, None), "lead long")
    steps = [i / (4 * n_tasks) for i in range(1, 4 * n_tasks)]
    splitters = np.array(leads.agg(F.percentile_approx("lead", steps, 100 * n_tasks)).first()[0] or [], np.int64)

    placed = texts.mapInArrow(_find_anchors(length, splitters),
                              "bucket int, gram long, surroundings long, key long, at long")
    matched = materialize(placed.repartition("bucket").sortWithinPartitions("bucket")
                          .mapInArrow(_match_anchors, "bucket int, key long, at long"), "anchors")

    # Both joins below shuffle the same columns alike, so Spark shuffles them once.
    still_open = matched.where("bucket >= 0").groupBy("key").agg(F.collect_list("at").alias("places"))
    around = (texts.join(still_open, "key", "left")
              .select("key", F.when(F.col("places").isNotNull(), F.col("text")).alias("text"), "places", "row")
              .mapInArrow(_cut_surroundings(length, splitters), "bucket int, key long, at long, surroundings binary"))
    partial = (around.repartition("bucket").sortWithinPartitions("bucket")
               .mapInArrow(_match_strings(length), "key long, start long, stop long"))
    whole = matched.where("bucket < 0").select(
        "key", F.shiftright("at", 16).alias("start"),
        (F.shiftright("at", 16) + F.col("at").bitwiseAND(F.lit(255)) + length).alias("stop"))
    spans = (whole.unionByName(partial).groupBy("key")
             .agg(F.collect_list(F.shiftleft("start", 32) + F.col("stop")).alias("spans")))
    schema = StructType([texts.schema["row"], *(StructField(c, LongType()) for c in ("n_bytes", "n_removed", "n_spans")),
                         StructField("kept", BinaryType())])
    return (texts.join(spans, "key", "left").select("key", "text", "row", "spans")
            .mapInArrow(_cut_repeats(characters), schema))
