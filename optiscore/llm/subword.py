"""SentencePiece encoding and decoding with a batched Viterbi search.

A text's best segmentation maximises the sum of its pieces' scores.  Words of
equal length advance together, one character at a time: hashes of all substrings
that end there are looked up among the sorted hashes of the pieces, and the best
of them is kept with a pointer back to where it starts.

Unigram models give the scores.  Models trained by merging pairs only rank their
pieces; their ranks are read as frequencies under Zipf's law, which favours few
and frequent pieces.  Ids then decode to the same text, but need not be those
that replaying the merges would give.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

BLANK = "▁"       # stands for a space
UNKNOWN_PENALTY = 10.0  # below the worst piece, as the format defines it
CACHED_WORDS = 500_000
UNIGRAM, CONTROL = 1, 3   # codes of the model format
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Pieces:
    """A model's pieces as arrays, ready to be sent to executors."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        kind = sentencepiece_model_pb2.ModelProto.SentencePiece
        self.model = model
        self.text = [p.piece for p in proto.pieces]
        self.types = np.array([p.type for p in proto.pieces])
        self.unknown = int(np.flatnonzero(self.types == kind.UNKNOWN)[0])
        score = np.array([p.score for p in proto.pieces], np.float32)
        usable = self.types == kind.NORMAL
        if proto.trainer_spec.model_type != UNIGRAM:
            rank = np.empty(len(score))
            rank[np.lexsort((np.arange(len(score)), -score, ~usable))] = np.arange(len(score))
            score = -np.log((rank + 2) * np.log(usable.sum() + 2)).astype(np.float32)
        self.score = score
        self.unknown_score = np.float32(score[usable].min() - UNKNOWN_PENALTY)
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == kind.BYTE}
        self.longest = max(len(t) for t, u in zip(self.text, usable) if u)
        self.prefixed = proto.normalizer_spec.add_dummy_prefix
        keys = np.array([_hashes(_codes([t]))[-1, 0] if u else 0 for t, u in zip(self.text, usable)], np.uint64)
        ids = np.flatnonzero(usable)
        self.ids = ids[np.argsort(keys[ids])]
        self.keys = keys[self.ids]
        if (self.keys[1:] == self.keys[:-1]).any():
            raise ValueError("two pieces share a hash")
        # Most substrings are no piece: their first 20 bits already tell.
        self.possible = np.zeros(1 << 20, bool)
        self.possible[self.keys >> np.uint64(44)] = True

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows and columns of the hashes that are pieces, and the pieces' ids."""
        row, column = np.nonzero(self.possible[keys >> np.uint64(44)])
        likely = keys[row, column]
        at = np.minimum(np.searchsorted(self.keys, likely), len(self.keys) - 1)
        same = self.keys[at] == likely
        return row[same], column[same], self.ids[at[same]]


def _codes(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row each."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), -1)


def _hashes(codes: np.ndarray) -> np.ndarray:
    """Hash of every prefix, the empty one first; a column for each word."""
    mixed = (codes.T.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(31)
    out = np.zeros((codes.shape[1] + 1, len(codes)), np.uint64)
    for i, row in enumerate(mixed):
        out[i + 1] = out[i] * _BASE + row
    return out


def segment(words: list[str], pieces: Pieces) -> list[bytes]:
    """Best ids of words that all have the same length, as 32-bit numbers.

    Of two segmentations with equal sums the one with the longer last piece wins.
    """
    n, length = len(words), len(words[0])
    prefix = _hashes(_codes(words))
    power = np.cumprod(np.full(pieces.longest, _BASE))[::-1, None]
    best = np.zeros((length + 1, n), np.float32)
    back = np.zeros((length + 1, n), np.int32)
    chosen = np.zeros((length + 1, n), np.int32)
    every = np.arange(n)
    for end in range(1, length + 1):
        first = max(0, end - pieces.longest)      # candidates start at first .. end - 1
        start, word, ids = pieces.find(prefix[end] - prefix[first:end] * power[first - end:])
        total = np.full((end - first, n), -np.inf, np.float32)
        which = np.full((end - first, n), pieces.unknown, np.int32)
        total[-1] = best[end - 1] + pieces.unknown_score
        total[start, word] = best[start + first, word] + pieces.score[ids]
        which[start, word] = ids
        pick = np.argmax(total, axis=0)
        best[end], back[end], chosen[end] = total[pick, every], pick + first, which[pick, every]
    # Follow the pointers of all words at once, from their ends to their starts.
    at, steps = np.full(n, length), []
    while at.any():
        steps.append(np.where(at > 0, chosen[at, every], -1))
        at = back[at, every]
    paths = np.array(steps[::-1], np.int32).T
    used = paths >= 0
    flat, stops = paths[used].tobytes(), (4 * np.cumsum(used.sum(axis=1))).tolist()
    out = [flat[a:b] for a, b in zip([0, *stops], stops)]
    for i in np.flatnonzero((paths == pieces.unknown).any(axis=1)) if pieces.bytes else ():
        out[i] = _with_bytes(words[i], paths[i][used[i]].tolist(), pieces)
    return out


def _with_bytes(word: str, ids: list[int], pieces: Pieces) -> bytes:
    """Ids with every unknown character spelt out in bytes."""
    at, out = 0, []
    for i in ids:
        if i == pieces.unknown:
            out += [pieces.bytes[b] for b in word[at].encode("utf-8", "surrogatepass")]
            at += 1
        else:
            out.append(i)
            at += len(pieces.text[i])
    return np.array(out, np.int32).tobytes()


class Encoder:
    """Encodes texts; each distinct word is segmented once."""

    def __init__(self, pieces: Pieces):
        from sentencepiece import SentencePieceProcessor
        self.pieces = pieces
        self.normalise = SentencePieceProcessor(model_proto=pieces.model).normalize
        # No piece has a blank behind another character, so words are independent.
        self.words = re.compile(f"{BLANK}+[^{BLANK}]*|[^{BLANK}]+")
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        split = [self.words.findall(self.normalise(t)) if t else [] for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        by_length: dict[int, list[str]] = {}
        for word in {w for words in split for w in words} - self.known.keys():
            by_length.setdefault(len(word), []).append(word)
        for length, words in by_length.items():
            step = max(1, (1 << 16) // length)
            for at in range(0, len(words), step):
                part = words[at:at + step]
                self.known.update(zip(part, segment(part, self.pieces)))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in split]


def encode_documents(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text",
                     batch_texts: int = 512) -> DataFrame:
    """Ids of every document: key and ids (array of int).

    A null or empty text has no ids.  The model file is read once, here, and sent
    along with the tasks.
    """
    with open(model_file, "rb") as file:
        pieces = Pieces(file.read())

    def run(batches):
        encoder = Encoder(pieces)
        for whole in batches:
            for at in range(0, whole.num_rows, batch_texts):
                batch = whole.slice(at, batch_texts)
                ids = encoder.encode([t or "" for t in batch.column(1).to_pylist()])
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                values = pa.array(np.concatenate(ids)) if ids else pa.array([], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), values)], ["key", "ids"])

    slim = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = slim.schema["key"].dataType.simpleString()
    return slim.mapInArrow(run, f"key {kind}, ids array<int>").withColumnRenamed("key", key)


def decode_documents(encoded: DataFrame, model_file: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """Texts of encoded documents: key, ids and text.  Null ids give an empty text."""
    with open(model_file, "rb") as file:
        pieces = Pieces(file.read())
    raw = {i: bytes([b]) for b, i in pieces.bytes.items()}
    table = [raw.get(i, b"" if kind == CONTROL else t.replace(BLANK, " ").encode("utf-8"))
             for i, (t, kind) in enumerate(zip(pieces.text, pieces.types.tolist()))]

    def run(batches):
        for batch in batches:
            texts = []
            for row in batch.column(1):
                found = row.values
                data = b"" if found is None else b"".join(map(table.__getitem__, found.to_numpy().tolist()))
                texts.append(data[1:] if pieces.prefixed and data[:1] == b" " else data)
            text = pa.array([t.decode("utf-8", "replace") for t in texts], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, text], ["key", "ids", "text"])

    slim = encoded.select(F.col(key).alias("key"), F.col(ids).alias("ids"))
    kind = slim.schema["key"].dataType.simpleString()
    return slim.mapInArrow(run, f"key {kind}, ids array<int>, text string").withColumnRenamed("key", key)
