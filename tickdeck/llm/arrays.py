"""Arrow text columns as numpy arrays: whole batches of texts are cut into
words and hashed at once, without a Python step per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
_MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _byte_values() -> np.ndarray:
    """A random number for each byte of a word, 0 for bytes between words.

    Letters, digits and all non-ASCII bytes form words; A-Z count as a-z.
    """
    folded = np.arange(256, dtype=np.uint64)
    folded[65:91] += np.uint64(32)
    values = _mixed(folded + np.uint64(1))
    inside = np.zeros(256, bool)
    inside[48:58] = inside[65:91] = inside[97:123] = inside[128:] = True
    return np.where(inside, values, np.uint64(0))


_VALUES = _byte_values()
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the multiplier and of its inverse, modulo 2^64."""
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + (SLICE_BYTES >> 1))
        for k, base in enumerate((_MULTIPLIER, pow(_MULTIPLIER, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``SLICE_BYTES`` of text; a longer
    text comes alone. Memory then depends on the longest text, not on the batch."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in a row, and where each text begins (and the last ends). Null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def lower_latin(data: np.ndarray) -> np.ndarray:
    """Lower case for the accented capitals of western European languages (À to Þ)."""
    capital = np.zeros(len(data), bool)
    capital[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    return data + capital * np.uint8(32)


def run_starts(inside: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where runs of marked bytes begin; a run never crosses from one text into the next."""
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = at[:-1][at[:-1] < at[1:]]
    first[begins] = inside[begins]
    return np.flatnonzero(first)


def hash_runs(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the letters and digits from each start up to the next, without case."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _power_tables(len(data))
    return _mixed(np.add.reduceat(_VALUES[data] * up[: len(data)], starts) * down[starts])


# First characters of scripts written without spaces, each followed by the first one behind them:
# Thai to Tibetan, Myanmar, Khmer, kana and Han, then Han and kana in further blocks.
UNSPACED = np.array([0x0E00, 0x10A0, 0x1780, 0x1800, 0x3000, 0xA000, 0xF900, 0xFB00, 0xFF66, 0xFFA0, 0x1B000, 0x1B170, 0x20000, 0x40000])


def unspaced_edges(data: np.ndarray) -> np.ndarray:
    """Where characters of scripts without spaces begin, and where they end."""
    lead = np.flatnonzero(data >= 0xE0)
    code, long = data[lead].astype(np.int64) & 15, data[lead] >= 0xF0
    for k in (1, 2):
        code = code << 6 | data[lead + k] & 63
    code[long] = code[long] << 6 | data[lead[long] + 3] & 63
    own = np.searchsorted(UNSPACED, code, side="right") % 2 == 1
    return np.concatenate([lead[own], (lead + 3 + long)[own]])


def _word_bounded(data: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about ``SLICE_BYTES`` that together cover all bytes and end between words."""
    start = 0
    while start < len(data):
        stop = min(len(data), start + SLICE_BYTES)
        while stop < len(data) and _VALUES[data[stop]]:
            ahead = np.flatnonzero(_VALUES[data[stop : stop + 4096]] == 0)
            stop = min(len(data), stop + (int(ahead[0]) if len(ahead) else 4096))
        yield start, stop
        start = stop


def word_hashes(texts: pa.Array, split_unspaced: bool = False, fold_accents: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of every text, and each text's first word.

    Words are runs of letters, digits and non-ASCII characters, compared
    without case (of A-Z only, unless ``fold_accents``). With ``split_unspaced``,
    each character of a script without spaces is a word. The second array has one
    more entry than there are texts. Long texts are worked on in parts.
    """
    data, at = utf8(texts)
    hashes, positions = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for begin, end in _word_bounded(data, at):
        part = lower_latin(data[begin:end]) if fold_accents else data[begin:end]
        inside = _VALUES[part] != 0
        inner = at[np.searchsorted(at, begin) : np.searchsorted(at, end)] - begin
        starts = run_starts(inside, np.append(inner, end - begin))
        if split_unspaced and len(edges := unspaced_edges(part)):
            edges = edges[edges < len(part)]
            starts = np.union1d(starts, edges[inside[edges]])
        hashes.append(hash_runs(part, starts))
        positions.append(starts + begin)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(positions), at)


def all_word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``word_hashes`` of a long column, worked out slice by slice to keep memory low."""
    parts = [word_hashes(b.column("text")) for b in slices([pa.RecordBatch.from_arrays([texts], ["text"])])]
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    counts = np.concatenate([np.diff(at) for _, at in parts])
    return np.concatenate([h for h, _ in parts]), np.concatenate([[0], np.cumsum(counts)])


def sums_by_text(rows: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sum the rows (words, positions) of each text; a text without rows gives zeros."""
    out = np.zeros((len(at) - 1, *rows.shape[1:]), rows.dtype)
    some = at[:-1] < at[1:]
    if some.any():
        out[some] = np.add.reduceat(rows, at[:-1][some], axis=0)
    return out


def hashed_pieces(texts: pa.Array, alphabet: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of the three bytes from every byte on, as ``alphabet`` translates them, and where texts begin.

    The first of several spaces in a row, and text that ends there, give 0.
    """
    data, at = utf8(texts)
    own = np.concatenate([alphabet[lower_latin(data)], np.full(2, 32, np.uint8)]).astype(np.uint32)
    numbers = own[:-2] << np.uint32(16) | own[1:-1] << np.uint32(8) | own[2:]
    hashed = (numbers * np.uint32(2654435761)) >> np.uint32(32 - bits)
    hashed[(own[:-2] == 32) & (own[1:-1] == 32)] = 0
    return hashed.astype(np.int32), at


def piece_shares(texts: pa.Array, alphabet: np.ndarray, bits: int) -> np.ndarray:
    """A row for each text: how often each hashed piece occurs, as a share of all but piece 0."""
    x, row = np.zeros((len(texts), 1 << bits), np.float32), 0
    for part in slices([pa.RecordBatch.from_arrays([texts], ["text"])]):
        numbers, at = hashed_pieces(part.column("text"), alphabet, bits)
        for start, stop in zip(at[:-1], at[1:]):
            x[row] = np.bincount(numbers[start:stop], minlength=x.shape[1])
            row += 1
    x[:, 0] = 0
    x /= np.maximum(1, x.sum(axis=1, keepdims=True))
    return x
