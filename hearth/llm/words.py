"""Words of a whole Arrow batch as 64-bit hashes, computed with array operations.

Words are hashed rather than kept as strings, so that a batch of long texts
needs a few bytes per word and no Python object per word. A-Z is folded to a-z;
all other bytes of the UTF-8 text count as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2_000_000

_BYTES = np.arange(256)
#: Space and the control characters from tab to carriage return separate words.
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Letters, digits and every byte of a character outside ASCII.
LETTERS = ((_BYTES >= 0x80) | ((_BYTES >= 48) & (_BYTES <= 57))
           | ((_BYTES >= 65) & (_BYTES <= 90)) | ((_BYTES >= 97) & (_BYTES <= 122)))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
_BYTE_CODES = mix((_LOWER.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
_STEP = 0xD1342543DE82EF95


def _powers(n: int) -> np.ndarray:
    steps = np.full(n, _STEP, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts on end, and where each text begins (nulls are empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, starts, data = texts.buffers()
    starts = np.frombuffer(starts, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data, starts


def chunks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about CHUNK_BYTES: first row, end row, bytes, offsets."""
    data, starts = text_bytes(texts)
    row = 0
    while row < len(starts) - 1:
        end = int(np.searchsorted(starts, starts[row] + CHUNK_BYTES, "right")) - 1
        end = min(max(end, row + 1), len(starts) - 1)
        yield row, end, data[starts[row]:starts[end]], starts[row:end + 1] - starts[row]
        row = end


def hash_words(data: np.ndarray, starts: np.ndarray,
               alphabet: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash each word of the texts; also return each text's first word and each word's ending.

    ``alphabet`` says for each byte value whether it belongs to words. The
    second array has one more entry than there are texts. An ending is a number made
    of the word's last two bytes.
    """
    inside = alphabet[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = starts[:-1][starts[:-1] < len(data)]
    first[heads] = inside[heads]
    text_words = np.searchsorted(np.flatnonzero(first), starts)
    letters = data[inside]
    begins = np.flatnonzero(first[inside])
    if not len(begins):
        return np.zeros(0, np.uint64), text_words, begins
    lengths = np.diff(begins, append=len(letters))
    place = np.arange(len(letters)) - np.repeat(begins, lengths)
    codes = _BYTE_CODES[letters] * _powers(int(lengths.max()))[place]
    hashes = mix(np.add.reduceat(codes, begins) + lengths.astype(np.uint64))
    last = begins + lengths - 1
    endings = _LOWER[letters[last]] + 256 * _LOWER[letters[np.maximum(last - 1, begins)]]
    return hashes, text_words, endings


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of each run of ``n`` words (fewer words than ``n``: none)."""
    count = max(0, len(words) - n + 1)
    total = np.zeros(count, np.uint64)
    for i in range(n):
        total = total * np.uint64(_STEP) + words[i:i + count]
    return mix(total)
