"""The terms of whole Arrow batches: runs of chosen characters, found without a Python loop over words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def term_bytes(digits: bool) -> np.ndarray:
    """What each byte of a text becomes: a-z for A-Z, itself in a term, else a space.

    Letters and all characters beyond ASCII belong to terms, and digits do if ``digits``.
    """
    table = np.arange(256, dtype=np.uint8)
    ascii_bytes = table[:128].copy()
    letter = ((ascii_bytes | 32) >= ord("a")) & ((ascii_bytes | 32) <= ord("z")) & (ascii_bytes >= ord("A"))
    digit = (ascii_bytes >= ord("0")) & (ascii_bytes <= ord("9"))
    table[:128] = np.where(letter, ascii_bytes | 32, np.where(digit & digits, ascii_bytes, 32))
    return table


def split_terms(texts: pa.Array, table: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The terms of all texts one after another, and how many each text has; a null text has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    clean = pa.py_buffer(table[np.frombuffer(data or b"", np.uint8)])
    spaced = pa.Array.from_buffers(pa.large_string(), len(texts), [None, offsets, clean], offset=texts.offset)
    parts = pc.ascii_split_whitespace(spaced)
    words = parts.flatten()
    real = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0
    before = np.concatenate([[0], np.cumsum(real)])
    bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False))]).astype(np.int64)
    return words.filter(pa.array(real)), np.diff(before[bounds])


def gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of ``data`` that begin at ``starts`` and have these lengths, one after another."""
    ends = np.cumsum(lengths)
    places = np.arange(ends[-1] if len(ends) else 0)
    places += np.repeat(starts - (ends - lengths), lengths)
    return data[places]
