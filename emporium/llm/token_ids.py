"""Fast exact token ids for whole texts, from a byte-level BPE tokenizer file.

Text is encoded word by word: the tokenizer never joins what stands before a space to what
follows, so each distinct word needs encoding only once and whole texts are put together from
the ids of their words. Arrow finds the distinct words of many texts at once; only these are
looked up among the word parts met before.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from emporium.llm.byte_text import utf8_slices

#: Bytes of text whose distinct words are found together; a single longer text is still taken whole.
TEXT_BYTES = 6_000_000
SPACE = 32
#: First and last bytes of white space characters; other characters can share them.
_WHITE = [char.encode() for char in map(chr, range(0x3001)) if char.isspace()]
MAY_BEGIN_WHITE, MAY_END_WHITE = np.zeros((2, 256), dtype=bool)
MAY_BEGIN_WHITE[[char[0] for char in _WHITE]] = True
MAY_END_WHITE[[char[-1] for char in _WHITE]] = True
#: A-Z and a-z, and the bytes that make a letter (À to ÿ) after the byte ``ACCENT``.
IS_LETTER, IS_ACCENTED = np.zeros((2, 256), dtype=bool)
IS_LETTER[65:91] = IS_LETTER[97:123] = True
IS_ACCENTED[0x80:0xC0] = True
IS_ACCENTED[[0x97, 0xB7]] = False  # × and ÷
ACCENT = 0xC3


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    """The strings between neighbouring offsets into UTF-8 bytes, without copying them."""
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data))


def _numbers(table: defaultdict[str, int], keys: Sequence[str]) -> tuple[np.ndarray, list[str]]:
    """The number of each key, and the keys that ``table`` had not met and now numbers in order."""
    known = len(table)
    numbers = np.fromiter(map(table.__getitem__, keys), np.int64, len(keys))
    return numbers, list(islice(reversed(table), len(table) - known))[::-1]


class _Ids:
    """Lists of token ids by number, stored end to end."""

    def __init__(self) -> None:
        self.ids, self.ends, self.count = np.zeros(1 << 20, np.uint32), np.zeros(1 << 18, np.int64), 0

    def extend(self, ids: np.ndarray, sizes: np.ndarray) -> None:
        used = int(self.ends[self.count])
        if used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids[:used], np.zeros(used + len(ids), np.uint32)])
        if self.count + len(sizes) >= len(self.ends):
            self.ends = np.concatenate([self.ends[:self.count + 1], np.zeros(self.count + len(sizes), np.int64)])
        self.ids[used:used + len(ids)] = ids
        self.ends[self.count + 1:self.count + 1 + len(sizes)] = used + np.cumsum(sizes)
        self.count += len(sizes)

    def take(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the numbered lists one after another, and the length of each list."""
        starts = self.ends[numbers]
        sizes = self.ends[numbers + 1] - starts
        reached = np.cumsum(sizes)
        return self.ids[np.arange(sizes.sum()) + np.repeat(starts - reached + sizes, sizes)], sizes


class TokenEncoder:
    """Ids of texts by the tokenizer in ``path``, the same as its own ``encode`` gives without added tokens.

    ``capacity`` bounds the remembered word parts, and eight times as many their ids. Beyond it
    they are forgotten and encoded anew, which costs time but changes no result.
    """

    def __init__(self, path: str, capacity: int = 1_000_000) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.model._resize_cache(0)  # words are remembered here
        self.capacity = capacity
        #: Names that the tokenizer looks for before anything else; a text with one is encoded whole.
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.opens_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.opens_word[[number for token, number in vocabulary.items() if token[0] == "Ġ"]] = True  # stands for a space
        self._forget()

    def _forget(self) -> None:
        self.parts, self.part_ids = defaultdict(count(1).__next__, {"": 0}), _Ids()
        self.part_ids.extend(np.zeros(0, np.uint32), np.zeros(1, np.int64))

    def encode(self, texts: pa.Array | Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and where each text begins (one more at the end)."""
        column = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        ids, starts = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)]
        for _, _, data, bounds in utf8_slices(column, TEXT_BYTES):
            found, reached = self._encode(data, bounds)
            ids.append(found)
            starts.append(starts[-1][-1] + reached[1:])
        return np.concatenate(ids), np.concatenate(starts)

    def _encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        if len(self.parts) > self.capacity or self.part_ids.ends[self.part_ids.count] > 8 * self.capacity:
            self._forget()
        whole = self._with_names(_strings(data, bounds))
        offsets = _word_offsets(data, bounds, whole)
        words = _strings(data, offsets).dictionary_encode()
        ids, sizes = self._word_ids(words.dictionary, whole.any())
        ends = np.concatenate([[0], np.cumsum(4 * sizes)])
        coded = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
        _, reached, joined = coded.take(words.indices).buffers()
        reached = np.frombuffer(reached, np.int64)[np.searchsorted(offsets, bounds)] // 4
        return np.frombuffer(joined, np.uint32)[:reached[-1]], reached

    def _with_names(self, strings: pa.Array) -> np.ndarray:
        """Which strings hold a name that the tokenizer looks for before anything else."""
        found = np.zeros(len(strings), dtype=bool)
        for name in self.special:
            found |= pc.match_substring(strings, name).to_numpy(zero_copy_only=False)
        return found

    def _word_ids(self, words: pa.Array, named: bool) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words: leading letters and the rest apart, as many words share either."""
        _, offsets, data = words.buffers()
        offsets, data = np.frombuffer(offsets, np.int64)[:len(words) + 1], np.frombuffer(data, np.uint8)
        stems = _stem_ends(data, offsets)
        if named:
            stems = np.where(self._with_names(words), offsets[:-1], stems)
        parts = _strings(data, np.append(np.column_stack([offsets[:-1], stems]).ravel(), offsets[-1])).dictionary_encode()
        places, parts = parts.indices.to_numpy().reshape(-1, 2), parts.dictionary
        is_stem = np.zeros(len(parts), dtype=bool)
        is_stem[places[:, 0]] = True
        numbers = np.zeros(len(parts), dtype=np.int64)
        numbers[is_stem], new = _numbers(self.parts, parts.filter(pa.array(is_stem)).to_numpy(zero_copy_only=False))
        for first in range(0, len(new), 50_000):
            # Only a word's first token begins with a space, so many words are encoded as one text.
            some = new[first:first + 50_000]
            ids, _ = self._flat(["".join(some[a:a + 100]) for a in range(0, len(some), 100)])
            self.part_ids.extend(ids, np.diff(np.flatnonzero(self.opens_word[ids]), append=len(ids)))
        numbers[~is_stem], new = _numbers(self.parts, parts.filter(pa.array(~is_stem)).to_numpy(zero_copy_only=False))
        self.part_ids.extend(*self._flat(new))
        ids, sizes = self.part_ids.take(numbers[places.ravel()])
        return ids, sizes.reshape(-1, 2).sum(axis=1)

    def _flat(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and how many each text has."""
        ids, sizes = [np.zeros(0, np.uint32)], []
        for first in range(0, len(texts), 500):  # an encoding takes far more memory than its ids
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts[first:first + 500], add_special_tokens=False)]
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
            sizes += map(len, found)
        return np.concatenate(ids), np.array(sizes, dtype=np.int64)


def _word_offsets(data: np.ndarray, bounds: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Where words begin, each with the space before it, and the end of the last; ``whole`` texts are one word.

    White space runs are cut only where they begin and before their last space. Where bytes leave
    open whether a character is white space, the text is not cut, which is always right.
    """
    begins = np.zeros(len(data) + 1, dtype=bool)
    begins[bounds] = True
    spaces = np.flatnonzero(data == SPACE)
    after = np.minimum(spaces + 1, len(data) - 1)
    begins[spaces[~MAY_END_WHITE[data[spaces - 1]] | ~(MAY_BEGIN_WHITE[data[after]] | begins[spaces + 1])]] = True
    for row in np.flatnonzero(whole):
        begins[bounds[row] + 1:bounds[row + 1]] = False
    return np.flatnonzero(begins)


def _stem_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """End of each word's space and leading letters, if an ASCII character or nothing follows them; else its start."""
    letters = IS_LETTER[data]
    accents = np.flatnonzero(data[:-1] == ACCENT)
    accents = accents[IS_ACCENTED[data[accents + 1]]]
    letters[accents] = letters[accents + 1] = True
    stops = np.append(np.flatnonzero(~letters), len(data))
    starts, ends = offsets[:-1], offsets[1:]
    stems = np.minimum(stops[np.searchsorted(stops, starts + 1)], ends)
    plain = (stems == ends) | (data[np.minimum(stems, len(data) - 1)] < 128)
    return np.where((data[starts] == SPACE) & (stems > starts + 1) & plain, stems, starts)


class SharedEncoder:
    """A tokenizer file to broadcast; each Python worker builds its encoder when it first needs it.

    A worker keeps the encoder, and the words it has learnt, from task to task, and drops it with the
    broadcast as soon as it is given other work.
    """

    def __init__(self, path: str) -> None:
        self.path = path

    @cached_property
    def encoder(self) -> TokenEncoder:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core; more threads would take those of other tasks
        return TokenEncoder(self.path)
