"""Packing tokenised documents into fixed-length training sequences.

Only the histogram of piece lengths decides how sequences are filled, so the
plan is made once, on a table of at most ``size`` numbers, and holds for any
number of documents.  Pieces then find their place by their rank among pieces of
equal length.
"""

from __future__ import annotations

import json
import re
import zlib
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from optiscore.llm.sharding import number_rows
from optiscore.session import materialize

SEQUENCE = 2048
END_OF_TEXT = 1
PART_CHARS = 1 << 20    # of a text encoded at a time
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")

# How byte-level vocabularies of this family cut text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_alphabet() -> dict[str, int]:
    """Characters that stand for bytes in a byte-level vocabulary file.

    Visible Latin-1 characters stand for themselves; the other bytes, in order,
    take the characters from 256 on.
    """
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Encoder:
    """Token ids of texts, as little-endian 32-bit numbers.

    Texts that hold one of the vocabulary's added tokens, such as an end-of-text mark,
    are encoded by the tokenizers library, which gives these tokens their own ids;
    others by tiktoken, several times as fast.
    """

    def __init__(self, vocabulary: str):
        import tiktoken
        alphabet = byte_alphabet()
        with open(vocabulary, encoding="utf-8") as file:
            model = json.load(file)
        special = {t["content"] for t in model.get("added_tokens", [])}
        self.vocabulary = vocabulary
        self.added = re.compile("|".join(map(re.escape, sorted(special))) or r"(?!)")
        ranks = {bytes(map(alphabet.__getitem__, token)): i
                 for token, i in model["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def tokenizer(self):
        from tokenizers import Tokenizer
        return Tokenizer.from_file(self.vocabulary)

    def encode(self, text: str) -> bytes:
        if self.added.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(np.array(self.encoding.encode_ordinary(part), "<u4").tobytes() for part in text_parts(text))


def text_parts(text: str):
    """A text in parts of bounded length that are encoded as they would be within it.

    They end before a blank between two visible characters, which always starts a
    new token.
    """
    start = 0
    while start < len(text):
        blank = BETWEEN_WORDS.search(text, start + PART_CHARS)
        end = blank.start() if blank else len(text)
        yield text[start:end]
        start = end


def cut_pieces(docs: DataFrame, vocabulary: str, size: int = SEQUENCE, key: str = "doc_id",
               text: str = "text") -> DataFrame:
    """Tokenise documents, end each with id 1 and cut them every ``size`` ids.

    ``vocabulary`` is the JSON file of a byte-level tokenizer, readable on every
    executor.  Returns key, start, length, ids_crc32 and doc_tokens.  A null text
    counts as empty and gives one piece of one id.
    """
    end = np.array([END_OF_TEXT], "<u4").tobytes()

    def run(batches):
        encoder = Encoder(vocabulary)
        for batch in batches:
            row, start, length, crc, tokens = [], [], [], [], []
            for i, value in enumerate(batch.column(1)):
                ids = encoder.encode(value.as_py() or "") + end
                for at in range(0, len(ids), 4 * size):
                    piece = ids[at:at + 4 * size]
                    row.append(i)
                    start.append(at // 4)
                    length.append(len(piece) // 4)
                    crc.append(zlib.crc32(piece))
                    tokens.append(len(ids) // 4)
            columns = [batch.column(0).take(pa.array(row, pa.int32()))]
            columns += [pa.array(v, pa.int64()) for v in (start, length, crc, tokens)]
            yield pa.RecordBatch.from_arrays(columns, ["key", "start", "length", "ids_crc32", "doc_tokens"])

    slim = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = slim.schema["key"].dataType.simpleString()
    return slim.mapInArrow(run, f"key {kind}, start long, length long, ids_crc32 long, doc_tokens long")


def plan_packs(histogram: dict[int, int], size: int) -> list[tuple[int, list[int]]]:
    """Packing patterns as (how many sequences, lengths in order).

    Lengths are placed from the longest down, each into the shortest packs that
    are open: those with most room left.  Packs of one pattern are counted, not
    listed, so the work depends on the number of lengths alone.
    """
    open_packs: dict[int, list[tuple[int, list[tuple[int, int]]]]] = {}
    full = []
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = max(open_packs, default=0)
            if room < length:
                room, packs, pattern = size, left, []
            else:
                packs, pattern = open_packs[room].pop()
                if not open_packs[room]:
                    del open_packs[room]
            # As many of this length as fit go into each pack at once, unless
            # they run out before every pack has one.
            each = max(1, min(room // length, left // packs)) if pattern else 1
            used = min(packs, left)
            if used < packs:
                open_packs.setdefault(room, []).append((packs - used, pattern))
            left -= used * each
            grown, rest = pattern + [(length, each)], room - each * length
            if rest:
                open_packs.setdefault(rest, []).append((used, grown))
            else:
                full.append((used, grown))
    patterns = full + [p for room in sorted(open_packs) for p in open_packs[room]]
    return [(n, [length for length, times in pattern for _ in range(times)]) for n, pattern in patterns]


def place_table(histogram: dict[int, int], size: int) -> np.ndarray:
    """Where runs of pieces go: rows (first row, first sequence, offset).

    Rows count pieces ordered by length; each run fills one slot of one pattern.
    """
    next_row, total = {}, 0
    for length in sorted(histogram):
        next_row[length] = total
        total += histogram[length]
    places, sequence = [], 0
    for packs, lengths in plan_packs(histogram, size):
        offset = 0
        for length in lengths:
            places.append((next_row[length], sequence, offset))
            next_row[length] += packs
            offset += length
        sequence += packs
    return np.array(sorted(places), np.int64).reshape(-1, 3)


def pack_documents(docs: DataFrame, vocabulary: str, size: int = SEQUENCE, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Sequence and offset of every piece of every document.

    Returns key, start, length, ids_crc32, doc_tokens, sequence_id and offset.
    Repeated rows are packed each; an empty table gives an empty result.
    """
    # Numbering reads its input twice; saved pieces are tokenised once.
    pieces = materialize(cut_pieces(docs, vocabulary, size, key, text), "pieces")
    pieces = number_rows(pieces, ["length", "key", "start"])
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # up to size rows
    places = place_table(histogram, size)

    def run(batches):
        for batch in batches:
            row = batch.column("row").to_numpy()
            first, sequence, offset = places[np.searchsorted(places[:, 0], row, side="right") - 1].T
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence + row - first), pa.array(offset)],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    kept = pieces.select("key", "start", "length", "ids_crc32", "doc_tokens", "row")
    kind = kept.schema["key"].dataType.simpleString()
    return kept.mapInArrow(run, f"key {kind}, start long, length long, ids_crc32 long, doc_tokens long,"
                                " sequence_id long, offset long").withColumnRenamed("key", key)
