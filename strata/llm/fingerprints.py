"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash over the last eight bytes decides where a text is cut, so an edit
moves only the cuts near it. The hash also takes in how often the same eight bytes
occurred before; otherwise a repetitive text would be cut at every repeat or not at
all. Each chunk gives one character of a signature. A
fingerprint holds the block size, the signature at it and the one at twice the
size. The block size is the smallest power of two that cuts a text at most
`MOST_CUTS` times.

Fingerprints compare where their block sizes are equal or a factor of two apart:
one minus the edit distance of the signatures by their length, if they share a run
of characters that chance does not give. Otherwise the likeness is 0. Null texts
count as empty. Equal texts have equal fingerprints, and equal fingerprints have
likeness 1.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MOST_CUTS = 64
LEAST_BITS = 2
SHARED_RUN = 5
CODES = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"


def _signature(data: memoryview, cuts: np.ndarray) -> str:
    ends = [0, *(cuts + 1).tolist()]
    if ends[-1] < len(data):
        ends.append(len(data))
    return "".join([CODES[crc32(data[a:b]) & 63] for a, b in zip(ends, ends[1:])])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x


def _rolling(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each place, of the last eight bytes and how often they occurred before; and the places, in another order."""
    low = np.uint64((1 << 32) - 1)
    places = np.arange(len(data), dtype=np.uint64)
    found = np.sort(_mixed(np.ndarray(len(data), "<u8", b"\0" * 7 + data, strides=(1,))) & ~low | places)
    windows = found >> np.uint64(32)
    first = np.append(True, windows[1:] != windows[:-1])[: len(data)]
    before = places - np.maximum.accumulate(np.where(first, places, np.uint64(0)))
    return _mixed(windows << np.uint64(32) | before), found & low


def fingerprint_of(text: str | None) -> str:
    """The fingerprint as block size bits, signature and coarser signature, with colons between."""
    data = (text or "").encode("utf-8", "replace")
    rolling, places = _rolling(data)
    bits = LEAST_BITS
    keep = rolling < np.uint64(1 << 64 - bits)
    rolling, cuts = rolling[keep], places[keep].astype(np.int64)
    while len(cuts) > MOST_CUTS:
        bits += 1
        keep = rolling < np.uint64(1 << 64 - bits)
        cuts, rolling = cuts[keep], rolling[keep]
    view = memoryview(data)
    return f"{bits}:{_signature(view, np.sort(cuts))}:{_signature(view, np.sort(cuts[rolling < np.uint64(1 << 63 - bits)]))}"


def fingerprint(text: Column | str) -> Column:
    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(fingerprint_of, na_action=None)

    return of(text)


def _signature_likeness(a: Column, b: Column) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.length(a) - SHARED_RUN + 1, F.lit(1)))
    shared = F.exists(starts, lambda i: (F.length(a) >= SHARED_RUN) & F.contains(b, F.substring(a, i, F.lit(SHARED_RUN))))
    return F.when(shared, 1 - F.levenshtein(a, b) / F.greatest(F.length(a), F.length(b))).otherwise(0.0)


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1."""
    bits, fine, coarse = ([F.split_part(x, F.lit(":"), F.lit(k)) for x in (a, b)] for k in (1, 2, 3))
    apart = bits[0].cast("int") - bits[1].cast("int")
    return (
        F.when(a == b, 1.0)
        .when(apart == 0, F.greatest(_signature_likeness(*fine), _signature_likeness(*coarse)))
        .when(apart == 1, _signature_likeness(fine[0], coarse[1]))
        .when(apart == -1, _signature_likeness(coarse[0], fine[1]))
        .otherwise(0.0)
    )
