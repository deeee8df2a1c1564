"""Document fingerprints that scale with the text: all shingle hashes below a fraction.

Because the threshold is the same for every text, sketches of parts merge into the
sketch of the whole, and the share of a short text that a long one contains can be
estimated from their sketches alone.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from hearth.llm.words import chunks, mix

#: A shingle is so many bytes of text (about two words); a shorter text is one shingle.
SHINGLE_BYTES = 12
#: One hash in so many is kept.
KEEP_ONE_IN = 8
#: Hashes below this are kept, of which the upper 32 bits are stored.
LIMIT = np.uint64((1 << 64) // KEEP_ONE_IN)
_STEP = np.uint64(0xD1342543DE82EF95)


def text_sketches(texts: pa.Array) -> list[np.ndarray]:
    """The sorted kept hashes of each text (null and empty texts have none).

    Where no hash is below the threshold, the lowest one is kept; ``merge`` tells it by its size.
    """
    found = []
    for _, _, data, starts in chunks(texts):
        count = max(0, len(data) - SHINGLE_BYTES + 1)
        codes = data.astype(np.uint64) + np.uint64(1)
        hashes = np.zeros(count, np.uint64)
        for i in range(SHINGLE_BYTES):
            hashes *= _STEP
            hashes += codes[i:i + count]
        hashes = mix(hashes)
        kept = np.flatnonzero(hashes < LIMIT)
        edges = np.searchsorted(kept, starts)
        for row, (a, b) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist())):
            last = max(a, b - SHINGLE_BYTES + 1)
            places = kept[edges[row]:np.searchsorted(kept, last)] if last > a else kept[:0]
            if len(places):
                lowest = hashes[places]
            elif last > a:
                lowest = hashes[a:last].min()[None]
            else:
                value = np.zeros(1, np.uint64)
                for code in codes[a:b]:
                    value = value * _STEP + code
                lowest = mix(value)[:int(b > a)]
            found.append(np.unique((lowest >> np.uint64(32)).astype(np.uint32)))
    return found


def encode(sketch: np.ndarray) -> str:
    """A sketch as text."""
    return base64.b64encode(sketch.astype("<u4").tobytes()).decode()


def decode(sketch: str | None) -> np.ndarray:
    """The kept hashes of an encoded sketch."""
    return np.frombuffer(base64.b64decode(sketch or ""), "<u4")


def merge(sketches: list[np.ndarray]) -> np.ndarray:
    """The sketch of all texts together."""
    found = np.unique(np.concatenate(sketches)) if sketches else np.zeros(0, np.uint32)
    below = np.searchsorted(found, LIMIT >> np.uint64(32))
    return found[:max(1, below)]


@arrow_udf(StringType())
def sketch(texts: pa.Array) -> pa.Array:
    """The encoded sketch of each text; equal texts have equal sketches."""
    return pa.array([encode(s) for s in text_sketches(texts)], pa.string())


@arrow_udf(StructType([StructField(name, DoubleType()) for name in
                       ("of_left", "of_right", "likeness")]))
def containment(left: pa.Array, right: pa.Array) -> pa.Array:
    """Estimated share of each text found in the other, and the smaller of both shares.

    Two empty sketches are alike (1); an empty and another one are not (0).
    """
    shares = np.ones((len(left), 2))
    for row, (a, b) in enumerate(zip(left.to_pylist(), right.to_pylist())):
        if a != b:
            a, b = decode(a), decode(b)
            common = len(np.intersect1d(a, b, assume_unique=True))
            shares[row] = common / max(1, len(a)), common / max(1, len(b))
    columns = [*shares.T, shares.min(axis=1)]
    return pa.StructArray.from_arrays([pa.array(c) for c in columns],
                                      names=["of_left", "of_right", "likeness"])

