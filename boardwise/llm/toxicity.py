"""Toxic texts, also where the words are disguised.

Writers hide words with digits and symbols for letters (``1d10t``), spaces between
letters (``i d i o t``) and stretched letters (``idiooot``). The disguise is treated
as a noisy channel: each written character may stand for several letters or none,
and Viterbi decoding finds the reading that a character language model of the corpus
and the channel make most likely. A linear model then scores the restored text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from boardwise.llm import nb_svm
from boardwise.llm.features import SIZE, labelled_features, parts, word_prefixes
from boardwise.llm.words import hash_words

MAX_LABELLED = 6000
#: The letters that a digit or symbol may stand for.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
SEPARATORS = " .-_*"
#: Costs, in nats, of reading a character in another way than as it stands.
SUBSTITUTED, SEPARATOR_DROPPED, SHORTENED, SYMBOL_KEPT = 1.0, 0.3, 0.5, 3.0

_CLASSES = 64
_class = np.zeros(256, np.int64)
_class[97:123] = np.arange(1, 27)
_class[65:91] = np.arange(1, 27)
_class[128:] = 27 + np.arange(128) % 36
_letter = _class > 0
_stand_in = np.zeros(256, bool)
_stand_in[[ord(c) for c in STANDS_FOR]] = True


def character_model(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Log probabilities of each character class after two others, from the counts of all texts.

    Each task adds up its own counts, so at most 64 cubed of them leave it, and as many
    reach Spark's driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_CLASSES ** 3, np.int64)
        for batch in batches:
            for part in parts(batch.column(0)):
                c = _class[hash_words(part).data]
                if len(c) > 2:
                    total += np.bincount((c[:-2] * _CLASSES + c[1:-1]) * _CLASSES + c[2:], minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.record_batch({"gram": pa.array(found, pa.int64()), "n": pa.array(total[found], pa.int64())})

    rows = docs.select(text_col).mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_CLASSES ** 3)
    counts[rows["gram"].to_numpy()] = rows["n"].to_numpy()
    counts = counts.reshape(_CLASSES, _CLASSES, _CLASSES) + 0.1
    return np.log(counts / counts.sum(2, keepdims=True)).astype(np.float32)


def restore_text(model: np.ndarray, text: Column) -> Column:
    """The text with disguised words spelled out. A null text stays null."""
    @arrow_udf("string")
    def restore(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        restorer = Restorer(model)
        for batch in texts:
            restored = pa.chunked_array([restorer(part) for part in parts(batch)], pa.string()).combine_chunks()
            yield pa.array(np.where(batch.is_null(), None, restored.to_numpy(zero_copy_only=False)), pa.string())

    return restore(text)


def fit_toxicity(docs: DataFrame, labels: DataFrame, characters: np.ndarray, label_col: str = "toxic",
                 id_col: str = "doc_id", text_col: str = "text", max_rows: int = MAX_LABELLED) -> nb_svm.Model:
    """Learn toxic words from the restored labelled documents, at most ``max_rows`` of them.

    Labels other than 0 and 1 are left out. Without labels, or with one class only,
    every text scores alike.
    """
    rows, marks = labelled_features(docs, labels, label_col, id_col, text_col, _restored_features(characters), max_rows)
    return nb_svm.fit(rows, marks, SIZE)


def toxicity_score(characters: np.ndarray, model: nb_svm.Model, text: Column) -> Column:
    """The probability, from 0 to 1, that a whole text is toxic. A null text scores as an empty one."""
    @arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        features = _restored_features(characters)
        for batch in texts:
            yield pa.array([model.probability(f) for f in features(batch)], pa.float64())

    return score(text)


def _restored_features(characters: np.ndarray):
    def features(texts: pa.Array) -> Iterator[np.ndarray]:
        restorer = Restorer(characters)
        for part in parts(texts):
            yield from word_prefixes(restorer(part))
    return features


class Restorer:
    """Finds the words that look disguised in whole Arrow batches, and decodes them."""

    def __init__(self, model: np.ndarray) -> None:
        self.model = model
        self.decode = lru_cache(100_000)(self._decode)

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = hash_words(texts)
        data = np.concatenate([words.data, np.zeros(4, np.uint8)])
        n = len(words.data)
        letter = _letter[data]
        before = np.concatenate([[False], letter[:n - 1]]) if n else letter[:0]
        odd = _stand_in[data[:n]] & (letter[1:n + 1] | before & (data[1:n + 1] != data[:n]))
        odd &= before | (data[:n] != 33)  # an exclamation mark is a letter only inside a word
        odd |= letter[:n] & (data[:n] == data[1:n + 1]) & (data[:n] == data[2:n + 2]) & (data[:n] < 128)
        alone = letter[:n] & ~before & ~letter[1:n + 1]
        spaced = alone[:-4] & alone[2:-2] & alone[4:] if n > 4 else alone[:0]
        sums = np.concatenate([[0], np.cumsum(odd)])
        marked = sums[words.ends] > sums[words.starts]
        for shift in (0, 2, 4):
            at = np.flatnonzero(spaced) + shift
            marked[np.searchsorted(words.starts, at, "right") - 1] = True
        single = (words.ends - words.starts) <= 2
        texts = []
        for i in range(len(words.offsets) - 1):
            at, stop, end = words.offsets[i], words.bounds[i + 1], words.offsets[i + 1]
            found, k = [], 0
            own = np.flatnonzero(marked[words.bounds[i]:stop]) + words.bounds[i]
            while k < len(own):
                last = k
                while last + 1 < len(own) and own[last + 1] == own[last] + 1 and single[own[last]] and single[own[last + 1]]:
                    last += 1
                first, over = words.starts[own[k]], words.ends[own[last]]
                found += [words.data[at:first].tobytes(), self.decode(words.data[first:over].tobytes())]
                at, k = over, last + 1
            texts.append(b"".join([*found, words.data[at:end].tobytes()]))
        return pa.array(texts, pa.binary()).cast(pa.string(), safe=False)

    def _decode(self, written: bytes) -> bytes:
        """The likeliest reading: for each pair of last classes, the best score and its letters."""
        best = {(0, 0): (0.0, "")}
        runs = [(c, len(list(same))) for c, same in groupby(written.decode("utf-8", "replace"))]
        for place, (char, n) in enumerate(runs):
            last = place == len(runs) - 1
            options = [(char * n, SYMBOL_KEPT if not last and char in STANDS_FOR or char in SEPARATORS else 0.0)]
            options += [(x, SUBSTITUTED) for x in STANDS_FOR.get(char, "")]
            if char.isalpha() and n > 1:
                options += [(char, SHORTENED), (char * 2, SHORTENED)] if n > 2 else [(char, 2 * SHORTENED + 1)]
            if char in SEPARATORS and place and not last:
                options.append(("", SEPARATOR_DROPPED))
            after: dict[tuple[int, int], tuple[float, str]] = {}
            for state, (score, letters) in best.items():
                for option, cost in options:
                    total, (a, b) = score - cost, state
                    for c in _class[np.frombuffer(option.encode(), np.uint8)].tolist():
                        total += float(self.model[a, b, c])
                        a, b = b, c
                    if (a, b) not in after or after[a, b][0] < total:
                        after[a, b] = (total, letters + option)
            best = after
        return max((score + float(self.model[a, b, 0]), letters) for (a, b), (score, letters) in best.items())[1].encode()
