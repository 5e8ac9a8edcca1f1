"""Near-duplicate documents by SimHash, compared in bit slices.

A fingerprint's 64 bits are stored vertically: plane b holds bit b of all
fingerprints of a block, one bit each.  Shifting the planes by d places lines
every fingerprint up with the one d rows on, so each machine word yields 64
distances at once, counted with carry-save adders.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from optiscore.llm.graph import components
from optiscore.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles; 0 for a text without words.

    A-Z are lower-cased, words end at blanks, tabs and line ends, and repeated
    shingles count each time.  A bit is set if it is set in over half the hashes.
    """
    import xxhash
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    n = max(len(words) - width + 1, 1)
    starts = np.concatenate(([0], ends[:n - 1])).tolist()
    stops = (ends[min(width, len(words)) - 1:] - 1).tolist()
    of = xxhash.xxh64_intdigest
    hashes = np.fromiter((of(joined[a:b], SEED) for a, b in zip(starts, stops)), np.uint64, n)
    votes = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key and bits (the fingerprint as a signed long) of every row of ``docs``."""
    def run(batches):
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), width) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["key", "bits"])

    slim = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = slim.schema["key"].dataType.simpleString()
    return slim.mapInArrow(run, f"key {kind}, bits long").withColumnRenamed("key", key)


def block_masks(max_bits: int) -> list[int]:
    """Masks of which one at least is equal in any two fingerprints in reach.

    The bits form max_bits + 3 blocks.  Up to max_bits differences leave three
    blocks or more untouched, so every choice of three blocks is one mask.
    """
    edges = np.linspace(0, 64, max_bits + 4).round().astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    return [a | b | c for a, b, c in combinations(blocks, 3)]


def _planes(values: np.ndarray) -> np.ndarray:
    """64 rows of packed bits, one word of padding behind each."""
    bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    n = len(values)
    wide = np.zeros((64, (n + 63) // 64 * 64 + 64), np.uint8)
    wide[:, :n] = bits.T
    return np.packbits(wide, axis=1, bitorder="little").view(np.uint64)


def _shifted(row: np.ndarray, by: int) -> np.ndarray:
    words, bits = divmod(by, 64)
    moved = np.zeros_like(row)
    moved[:len(row) - words] = row[words:]
    if bits:
        low = moved >> np.uint64(bits)
        low[:-1] |= moved[1:] << np.uint64(64 - bits)
        return low
    return moved


def close_pairs(values: np.ndarray, group: np.ndarray, max_bits: int):
    """Yield arrays (i, j) of rows of one group that differ in max_bits or fewer.

    ``group`` is sorted.  All groups are compared side by side: step d compares
    each row with the one d places on.  Rows whose group has no row d places on
    are dropped as d grows, and words in which every pair is out of reach are
    abandoned before all planes are read.
    """
    rows = np.arange(len(values))
    left = np.searchsorted(group, group, side="right") - rows - 1   # later rows of the group
    levels = max_bits.bit_length()
    d = 1
    size = left.max(initial=0)
    while d <= size:
        # Keep whole groups that still have pairs at this distance.
        largest = np.maximum.reduceat(left, np.flatnonzero(np.diff(group, prepend=group[0] - 1)))
        members = np.repeat(largest, largest + 1)
        stay = members >= d
        rows, values, group, left = rows[stay], values[stay], group[stay], left[stay]
        planes = _planes(values)
        open_rows = np.zeros(planes.shape[1] * 64, np.uint8)
        for d in range(d, min(2 * d, int(size) + 1)):
            open_rows[:len(left)] = left >= d
            live = np.packbits(open_rows, bitorder="little").view(np.uint64)
            at = np.flatnonzero(live)
            live = live[at]
            counters = [np.zeros(len(at), np.uint64) for _ in range(levels)]
            over = ~live
            for b in range(64):
                carry = (planes[b] ^ _shifted(planes[b], d))[at]
                for k in range(levels):
                    counters[k], carry = counters[k] ^ carry, counters[k] & carry
                over |= carry
                if b % 16 == 15 and b < 63:
                    keep = over != np.uint64(0xFFFFFFFFFFFFFFFF)
                    if not keep.all():
                        at, over = at[keep], over[keep]
                        counters = [c[keep] for c in counters]
                    if not len(at):
                        break
            if len(at):
                over |= _above(counters, max_bits)
                near = np.unpackbits((~over).view(np.uint8), bitorder="little").reshape(-1, 64)
                word, bit = np.nonzero(near)
                i = at[word] * 64 + bit
                if len(i):
                    yield rows[i], rows[i + d]
        d += 1


def _above(counters: list[np.ndarray], limit: int) -> np.ndarray:
    """Lanes whose counter is larger than ``limit``."""
    more = np.zeros_like(counters[0])
    same = ~more
    for k in reversed(range(len(counters))):
        if limit >> k & 1:
            same = same & counters[k]
        else:
            more = more | (same & counters[k])
            same = same & ~counters[k]
    return more


def _join(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Give the rows linked by (i, j), and all with their labels, the smallest label."""
    while True:
        a, b = label[i], label[j]
        differ = a != b
        if not differ.any():
            return
        i, j, a, b = i[differ], j[differ], a[differ], b[differ]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label != label[label]).any():
            label[:] = label[label]


def _links(batches, max_bits: int, block_rows: int):
    """Links between fingerprints in each bucket, as a star per connected part.

    Batches come sorted by bucket; a bucket is handled once its last row is seen.
    """
    def linked(bucket, bits):
        group = np.cumsum(np.diff(bucket, prepend=bucket[:1]) != 0)
        sizes = np.bincount(group)
        several = sizes[group] > 1
        group, bits = group[several], bits[several]
        if not len(bits):
            return None
        label = np.arange(len(bits))
        waiting, n = [], 0
        for pair in close_pairs(bits, group, max_bits):
            waiting.append(pair)
            n += len(pair[0])
            if n > block_rows:
                _join(label, *map(np.concatenate, zip(*waiting)))
                waiting, n = [], 0
        if waiting:
            _join(label, *map(np.concatenate, zip(*waiting)))
        tied = label != np.arange(len(label))
        return pa.RecordBatch.from_arrays(
            [pa.array(bits[tied].view(np.int64)), pa.array(bits[label[tied]].view(np.int64))], ["a", "b"])

    buckets, values, n = [], [], 0
    for batch in batches:
        buckets.append(batch.column(0).to_numpy(zero_copy_only=False))
        values.append(batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64))
        n += batch.num_rows
        if n < block_rows or buckets[-1][-1] == buckets[0][0]:
            continue
        bucket, bits = np.concatenate(buckets), np.concatenate(values)
        cut = np.searchsorted(bucket, bucket[-1])
        if (out := linked(bucket[:cut], bits[:cut])) is not None:
            yield out
        buckets, values, n = [bucket[cut:]], [bits[cut:]], len(bits) - cut
    if n and (out := linked(np.concatenate(buckets), np.concatenate(values))) is not None:
        yield out


def near_links(bits: DataFrame, max_bits: int = MAX_BITS, block_rows: int = 1 << 18) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits``.

    ``bits`` has one column, bits, without repeats.  Every fingerprint goes to one
    bucket for each mask; fingerprints in reach share a bucket at least.  Within a
    bucket each connected part is returned as a star, so links never outnumber the
    rows compared.
    """
    masks = block_masks(max_bits)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = bits.select("bits", F.explode(F.array(*[
        F.xxhash64(F.lit(t), F.col("bits").bitwiseAND(F.lit(m))) for t, m in enumerate(signed)])).alias("bucket"))
    grouped = keyed.select("bucket", "bits").repartition("bucket").sortWithinPartitions("bucket")
    return grouped.mapInArrow(lambda x: _links(x, max_bits, block_rows), "a long, b long")


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint and component of every document.

    Returns key, fingerprint (16 hexadecimal digits) and component_id, the
    smallest key reachable over links of ``max_bits`` or fewer differing bits.
    Texts without words, null included, have fingerprint zero and link like any
    other.  Rows with equal fingerprints are one node, however many they are.
    """
    prints = materialize(fingerprints(docs, width, key, text), "simhash")
    classes = materialize(prints.groupBy("bits").agg(F.min(key).alias("least")), "simhash-classes")
    roots = components(near_links(classes.select("bits"), max_bits))
    parts = classes.join(roots, classes.bits == roots.node, "left").select(
        "bits", "least", F.coalesce("root", "bits").alias("root"))
    firsts = parts.groupBy("root").agg(F.min("least").alias("component_id"))
    named = parts.join(firsts, "root").select("bits", "component_id")
    return prints.join(named, "bits").select(
        key, F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
             key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each component of ``docs``: the one with the smallest key.

    Rows without a key come after all others.  Of rows that repeat a key in one
    component, one is kept.
    """
    # Saved with its numbers, which could differ if rows were numbered anew for each use.
    rows = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "simhash-rows")
    place = F.struct(F.col(key).isNull().alias("missing"), F.col(key).alias("key"),
                     F.xxhash64(text).alias("text"), F.col("_row").alias("row"))
    found = near_duplicates(rows.select(place.alias("place"), F.col(text).alias("text")), width, max_bits,
                            "place", "text")
    first = found.where(F.col("place.row") == F.col("component_id.row")).select(F.col("place.row").alias("_row"))
    return rows.join(first, "_row", "left_semi").select(*docs.columns)
