"""Threshold-scaled document sketches, in built-in column expressions only.

A sketch holds every shingle hash below a fixed fraction of the hash range, so
it grows with its document.  Sketches of parts merge by union, and a short
document's sketch can be looked up in a long one's: their overlap estimates how
much of one text is contained in the other, however unequal the two are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

SHINGLE_WORDS = 5
ONE_IN = 3   # a shingle hash is retained with this chance
CUT = -(1 << 63) + (1 << 64) // ONE_IN


def _retained(hashes: Column) -> Column:
    """What a sketch keeps of distinct hashes: those below the cut, or else the smallest."""
    low = F.filter(hashes, lambda x: x < F.lit(CUT))
    return F.when((F.size(low) == 0) & (F.size(hashes) > 0), F.array(F.array_min(hashes))).otherwise(F.sort_array(low))


def sketch(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """Sorted retained hashes of a text's word shingles.

    Words are compared in lower case.  A text shorter than a shingle is one
    shingle; a text without words has an empty sketch.  If no hash falls below
    the threshold, the smallest one is retained, so that short texts can be told
    apart.
    """
    words = F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def hashes(w: Column) -> Column:
        starts = F.when(F.size(w) == 0, F.array().cast("array<int>")).otherwise(
            F.sequence(F.lit(0), F.greatest(F.size(w) - width, F.lit(0))))
        return F.array_distinct(F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(width)])))

    # Arrays of one element name an intermediate result, so that it is computed once.
    named = F.transform(F.array(words), hashes)
    return F.transform(named, _retained)[0]


def merge_sketches(one: Column, other: Column) -> Column:
    """Sketch of all shingles of two texts, from their sketches."""
    return F.transform(F.array(F.array_union(one, other)), _retained)[0]


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of the smaller document's shingles found in the larger.

    A text that has no hash below the threshold is only like texts with the same
    sketch: a longer one's sketch says nothing about such a hash.  Two texts without words are alike (1); one without words is unlike any
    other text (0).
    """
    smaller = F.least(F.size(one), F.size(other))
    return F.when(F.greatest(F.size(one), F.size(other)) == 0, F.lit(1.0)).when(
        smaller == 0, F.lit(0.0)).otherwise(F.size(F.array_intersect(one, other)) / smaller)


def as_text(hashes: Column) -> Column:
    """A sketch as text: 16 hexadecimal digits per hash, in order."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def compare_texts(rows: DataFrame, text: str, others: list[str]) -> DataFrame:
    """Sketch the texts in column ``text`` and in ``others``, and compare each of these with the first.

    Adds <column>_sketch for every one of them (an array of hashes) and near_<column> for
    each of ``others`` (0 to 1); all rows and columns stay.  A null text counts as
    empty, and equal texts have equal sketches.
    """
    filled = {c: F.coalesce(c, F.lit("")) for c in [text, *others]}
    sketched = rows.select("*", *[sketch(value).alias(f"{c}_sketch") for c, value in filled.items()])
    return sketched.select("*", *[likeness(F.col(f"{text}_sketch"), F.col(f"{c}_sketch")).alias(f"near_{c}")
                                  for c in others])
