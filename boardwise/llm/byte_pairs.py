"""Byte-pair encoding by backtracking, in time linear in the text, and decoding.

Merging pairs one by one takes longer the longer a word is. Here an Aho-Corasick automaton
over the vocabulary tells the longest token that begins at each byte of a word. Tokens are
laid one after another, and each must be compatible with the one before: merging the bytes of
both together has to give just these two. If no token fits, the last one is taken back and a
shorter one tried. When all neighbours are compatible, the tokens are those that merging gives.
Decoding looks up where the bytes of each token begin in one array that holds all of them.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from boardwise.llm.terms import gather

#: How the byte-level vocabulary splits text into words before merging bytes.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SLICE_BYTES = 1 << 20  # encoding takes about 35 times as much memory on the way
_NONE = -1


class Remembered(dict):
    """Results of a function by its argument; forgets all when it holds too many."""

    def __init__(self, function: Callable, most: int) -> None:
        super().__init__()
        self.function, self.most = function, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        self[key] = result = self.function(key)
        return result


class BytePairs:
    """A byte-level vocabulary file with its merges, to encode texts and decode ids."""

    def __init__(self, path: str, remembered: int = 300_000) -> None:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        other = [b for b in range(256) if b not in plain]  # these stand in the file as characters from 256 on
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
        vocabulary = content["model"]["vocab"]
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        tokens = {i: bytes(byte[c] for c in token) for token, i in vocabulary.items() if token not in special}
        self.special = {name: i for name, i in special.items()}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self._read_merges(content["model"]["merges"], vocabulary, tokens)
        self._index({i: t for i, t in tokens.items() if self._arises(i)})
        tokens |= {i: name.encode() for name, i in special.items()}
        size = max(tokens) + 1
        self.offsets = np.concatenate([[0], np.cumsum([len(tokens.get(i, b"")) for i in range(size)]), [0]])
        self.offsets[-1] = self.offsets[-2]  # an id outside the vocabulary stands for no bytes
        self.data = np.frombuffer(b"".join(tokens.get(i, b"") for i in range(size)), np.uint8)
        self.words = Remembered(self._merged, remembered)

    def _read_merges(self, merges: list, vocabulary: dict[str, int], tokens: dict[int, bytes]) -> None:
        self.rank: dict[tuple[int, int], int] = {}
        self.born = dict.fromkeys(tokens, _NONE)  # the rank of the merge that makes a token
        self.halves: dict[int, tuple[int, int]] = {}
        for rank, merge in enumerate(merges):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, made = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            if made in self.halves or any(len(tokens[i]) > 1 and self.born[i] == _NONE for i in pair):
                raise ValueError(f"token {left + right!r} is made twice, or before its parts")
            self.rank[pair], self.born[made], self.halves[made] = rank, rank, pair
        self.compatible = Remembered(lambda pair: self._apart(pair >> 32, pair & 0xFFFFFFFF), 1_000_000)

    def _apart(self, left: int, right: int, end: float = float("inf")) -> bool:
        """Whether no merge before rank ``end`` joins bytes of two tokens that stand side by side.

        It goes back in time: the token made last is taken apart, and the two pieces that
        then touch must not have been merged until that moment. Equal pairs merge from the left.
        """
        while True:
            if self.rank.get((left, right), end) < end:
                return False
            if self.born[left] > self.born[right]:
                end, left = self.born[left], self.halves[left][1]
            elif self.born[right] != _NONE:
                end, right = self.born[right] + 1, self.halves[right][0]
            else:
                return True

    def _arises(self, token: int) -> bool:
        """Whether merging the bytes of a token gives the token itself."""
        if token not in self.halves:
            return self.born[token] == _NONE
        return self._apart(*self.halves[token], self.born[token]) and all(map(self._arises, self.halves[token]))

    def _index(self, tokens: dict[int, bytes]) -> None:
        self.ids = {t: i for i, t in tokens.items()}
        if len([t for t in self.ids if len(t) == 1]) < 256:
            raise ValueError("the vocabulary lacks single bytes")
        self.length = {i: len(t) for i, t in tokens.items()}
        self.shorter = {i: next((self.ids[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in self.ids), _NONE) for i, t in tokens.items()}
        self.automaton = ahocorasick.Automaton()
        for i, t in tokens.items():  # read backwards, the longest token that ends at a byte is the longest that begins there
            self.automaton.add_word(t[::-1].decode("latin-1"), i)
        self.automaton.make_automaton()

    def _longest(self, word: bytes) -> list[int]:
        """The longest token that begins at each byte, counted from the end of the word."""
        longest, last = [_NONE] * len(word), _NONE
        for place, token in self.automaton.iter(word[::-1].decode("latin-1")):
            if place != last:  # of the tokens that end at one place, the automaton gives the longest first
                longest[place] = token
                last = place
        return longest

    def _merged(self, word: str) -> bytes:
        """The ids of one word, as little-endian 32-bit numbers."""
        data = word.encode("utf-8", "replace")
        if data in self.ids:
            return self.ids[data].to_bytes(4, "little")
        longest, found, left = self._longest(data), [], len(data)
        length, compatible, dead = self.length, self.compatible, set()  # dead: places from which the rest can't be laid
        token, before = longest[-1], _NONE
        while True:
            rest = left - length[token]
            if rest not in dead and (before == _NONE or compatible[before << 32 | token]):
                found.append(token)
                if not rest:
                    return array("I", found).tobytes()
                left, before = rest, token
                token = longest[left - 1]
            elif self.shorter[token] != _NONE:
                token = self.shorter[token]
            else:
                dead.add(left)
                token = found.pop()
                left += length[token]
                before = found[-1] if found else _NONE

    def _encoded(self, text: str) -> bytes:
        """The ids of any text, word by word; strings of special tokens stand for these."""
        if text.isascii() and text.isalpha():
            return self.words[text]
        pieces = self.specials.split(text) if any(s in text for s in self.special) else [text]
        return b"".join(self.special[p].to_bytes(4, "little") if i % 2 else b"".join(map(self.words.__getitem__, WORD.findall(p)))
                        for i, p in enumerate(pieces))

    def _after_space(self, part: str) -> bytes:
        return self.words[" " + part] if part.isascii() and part.isalpha() else self._encoded(" " + part)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and where each text's begin and end; a null text has none.

        A word never holds a space but at its start. So texts are split at spaces, and each
        different part is encoded once. A space between other white space may belong to a longer
        word; texts with such a space, or with special tokens, are encoded whole.
        """
        texts = texts.cast(pa.large_string()).fill_null("")
        split = pc.split_pattern(texts, " ")
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))]).astype(np.int64)
        parts = split.flatten().dictionary_encode()
        number, different = parts.indices.to_numpy(zero_copy_only=False).astype(np.int64), parts.dictionary.to_pylist()
        first = bounds[:-1]
        starts = split.flatten().take(pa.array(first))
        ends = np.array([not p or p[-1].isspace() for p in different], bool)[number]
        ends[first] &= pc.binary_length(starts).to_numpy(zero_copy_only=False) > 0
        begins = np.array([not p or p[0].isspace() for p in different], bool)[number]
        odd = np.zeros(len(number), bool)
        odd[1:] = ends[:-1] & begins[1:]
        odd[first] = False
        marked = [np.flatnonzero(pc.match_substring(texts, name).to_numpy(zero_copy_only=False)) for name in self.special]
        whole = np.unique(np.concatenate([np.searchsorted(bounds, np.flatnonzero(odd), "right") - 1, *marked]))
        known = [*map(self._after_space, different), b""]
        lone = starts.to_pylist()
        for i in whole.tolist():
            lone[i] = texts[i].as_py()
        number[np.isin(np.repeat(np.arange(len(texts)), np.diff(bounds)), whole)] = len(different)
        number[first] = len(known) + np.arange(len(texts))
        known += map(self._encoded, lone)
        sizes = np.array([len(k) >> 2 for k in known], np.int64)
        lengths = sizes[number]
        ids = gather(np.frombuffer(b"".join(known), "<u4"), (np.cumsum(sizes) - sizes)[number], lengths)
        return ids, np.concatenate([[0], np.cumsum(lengths)])[bounds]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The text of each run of ids; bytes that are no UTF-8 become U+FFFD, and unknown ids nothing."""
        ids = np.minimum(ids.astype(np.int64), len(self.offsets) - 2)
        lengths = self.offsets[ids + 1] - self.offsets[ids]
        data = gather(self.data, self.offsets[ids], lengths)
        places = np.concatenate([[0], np.cumsum(lengths)])[bounds].astype(np.int64)
        texts = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(places), pa.py_buffer(data)])
        try:
            texts.validate(full=True)
            return texts
        except pa.ArrowInvalid:
            return pa.array([data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(places, places[1:])], pa.large_string())


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    """The vocabulary of a file, read once by each worker process."""
    return BytePairs(path)


def default_vocabulary() -> str:
    """The vocabulary ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _parts(batch: pa.Array) -> Iterator[pa.Array]:
    """Split an array between rows, so that each part holds about ``SLICE_BYTES``, or one longer row."""
    lengths = pc.binary_length(batch).fill_null(0).to_numpy(zero_copy_only=False)
    cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(lengths, dtype=np.int64) // SLICE_BYTES)) + 1).tolist(), len(batch)]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def encode_text(text: Column, vocabulary: str | None = None) -> Column:
    """The token ids of a whole text, as binary: little-endian 32-bit numbers. A null text has none."""
    path = vocabulary or default_vocabulary()

    @arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = []
            for part in _parts(batch):
                ids, bounds = byte_pairs(path).encode(part)
                found.append(_binary(ids.astype("<u4").view(np.uint8), 4 * bounds))
            yield pa.concat_arrays(found) if found else pa.array([], pa.binary())

    return encode(text)


def _binary(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]).cast(pa.binary())


def decode_text(ids: Column, vocabulary: str | None = None) -> Column:
    """The text of token ids as ``encode_text`` gives them; null ids give an empty text."""
    path = vocabulary or default_vocabulary()

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = []
            for part in _parts(batch):
                part = part.cast(pa.large_binary()).fill_null(b"")
                _, offsets, data = part.buffers()
                bounds = np.frombuffer(offsets, np.int64)[part.offset:part.offset + len(part) + 1]
                numbers = np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]].view("<u4")
                texts.append(byte_pairs(path).decode(numbers, (bounds - bounds[0]) // 4).cast(pa.string()))
            yield pa.concat_arrays(texts) if texts else pa.array([], pa.string())

    return decode(ids)
