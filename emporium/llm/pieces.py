"""SentencePiece encoding and decoding with work shared between words that begin alike.

The best segmentation of a word's beginning does not depend on how the word goes on. Distinct
words, each with its leading space marks, are therefore sorted, which lays them out as a
depth-first walk of their trie, and the forward pass over a word continues from the last character
that it has in common with the one before.

The forward pass keeps one state for each beginning: its last piece. For a model of ranked merges
(BPE), a piece may follow another exactly when merging the two pieces' characters by rank gives
back the two. Only one last piece fits each beginning, and following them back yields the very
pieces that merging the whole word by rank would give.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
_WORDS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


class PieceModel:
    """Pieces of a SentencePiece BPE model file, with an encoder and a decoder of its own."""

    def __init__(self, path: str, capacity: int = 600_000) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        names = [model.id_to_piece(k) for k in range(size)]
        special = [model.is_control(k) or model.is_unknown(k) or model.is_unused(k) for k in range(size)]
        self.byte_ids = {int(name[3:5], 16): k for k, name in enumerate(names) if model.is_byte(k)}
        self.unknown = model.unk_id()
        self.scores = {name: model.get_score(k) for k, name in enumerate(names) if not special[k] and not model.is_byte(k)}
        self.numbers = {name: k for k, name in enumerate(names) if name in self.scores}
        self.longest = max(map(len, self.scores))
        self.follows: dict[tuple[str, str], bool] = {}
        self.reachable = {name for name in self.scores if self.merge(name) == [name]}
        values = [b"" if special[k] else bytes([int(name[3:5], 16)]) if model.is_byte(k) else name.replace(MARK, " ").encode()
                  for k, name in enumerate(names)]
        self.bytes = np.frombuffer(b"".join(values), dtype=np.uint8)
        self.ends = np.concatenate([[0], np.cumsum([len(v) for v in values])])
        self.capacity = capacity
        self.known: dict[str, tuple[int, ...]] = {}

    def merge(self, text: str) -> list[str]:
        """Join the best-ranked neighbours, leftmost first, until no joined pair is a piece."""
        parts = list(text)
        while len(parts) > 1:
            ranked = [(-self.scores.get(a + b, -np.inf), k) for k, (a, b) in enumerate(zip(parts, parts[1:]))]
            best, k = min(ranked)
            if best == np.inf:
                break
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def may_follow(self, before: str, piece: str) -> bool:
        found = self.follows.get((before, piece))
        if found is None:
            if len(self.follows) > 2_000_000:
                self.follows.clear()
            found = self.follows[before, piece] = self.merge(before + piece) == [before, piece]
        return found

    def segment(self, words: list[str]) -> Iterator[tuple[str, list[str]]]:
        """Pieces of distinct words, in sorted order."""
        last = [""]  # last[i]: final piece of the first i characters of the current word
        previous = ""
        reachable, follows = self.reachable, self.follows
        for word in sorted(words):
            shared = len(commonprefix((previous, word)))
            del last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for begin in range(end - 1, max(-1, end - self.longest - 1), -1):
                    piece = word[begin:end]
                    if piece in reachable or begin == end - 1:
                        before = last[begin]
                        if not before:
                            if begin:
                                continue
                            break
                        fits = follows.get((before, piece))
                        if fits or (fits is None and self.may_follow(before, piece)):
                            break
                last.append(piece)
            previous = word
            pieces, end = [], len(word)
            while end:
                pieces.append(last[end])
                end -= len(last[end])
            yield word, pieces[::-1]

    def piece_ids(self, piece: str) -> list[int]:
        """A piece's id; a character that is no piece becomes its bytes, or the unknown id."""
        if piece in self.numbers:
            return [self.numbers[piece]]
        return [self.byte_ids[b] for b in piece.encode()] if self.byte_ids else [self.unknown]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and where each text begins (one more at the end)."""
        split = [_WORDS.findall(MARK + text.replace(" ", MARK)) if text else [] for text in texts]
        fresh = set(chain.from_iterable(split)).difference(self.known)
        if len(self.known) + len(fresh) > self.capacity:
            self.known = {}
            fresh = set(chain.from_iterable(split))
        for word, pieces in self.segment(list(fresh)):
            self.known[word] = tuple(chain.from_iterable(map(self.piece_ids, pieces)))
        ids = [np.fromiter(chain.from_iterable(map(self.known.__getitem__, words)), np.int32) for words in split]
        return np.concatenate([np.zeros(0, np.int32), *ids]), np.concatenate([[0], np.cumsum([len(i) for i in ids], dtype=np.int64)])

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> list[bytes]:
        """UTF-8 text of each list of ids, without the space that encoding puts in front."""
        sizes = (self.ends[1:] - self.ends[:-1])[ids]
        reached = np.concatenate([[0], np.cumsum(sizes)])
        data = self.bytes[np.arange(reached[-1]) + np.repeat(self.ends[ids] - reached[:-1], sizes)].tobytes()
        cuts = reached[starts].tolist()
        return [data[a + 1:b] if b > a and data[a] == 32 else data[a:b] for a, b in zip(cuts, cuts[1:])]


_MODELS: dict[str, PieceModel] = {}


def piece_model(path: str) -> PieceModel:
    """The model of a file, kept for as long as the Python worker lives."""
    if path not in _MODELS:
        _MODELS[path] = PieceModel(path)
    return _MODELS[path]


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """Encode ``text`` of every row with the BPE ``model`` file and decode it again.

    Returns ``doc_id``, ``ids`` and ``decoded``. Null and empty texts have no ids and decode to an
    empty text. A text that itself has the mark ``▁`` gets spaces in its place. Rows are encoded
    one by one, so repeated rows repeat; other columns are dropped.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 2000):
                part = batch.slice(first, 2000)
                ids, starts = piece_model(model).encode(part.column("text").to_pylist())
                decoded = pa.array(piece_model(model).decode(ids, starts), pa.binary()).cast(pa.string())
                yield pa.record_batch([part.column("doc_id"), pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids)),
                                       decoded], ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string")
