"""Document fingerprints from locally consistent parsing.

A text is cut into phrases by its content alone, phrases are cut into longer phrases in the
same way, and so on up to the whole text. Where to cut is decided by deterministic coin
tossing, which looks at a few neighbouring symbols only. Two texts that share a passage
therefore cut its inside alike, wherever it stands, and give its phrases the same names. A
fingerprint keeps a fixed number of a text's phrases, chosen by name, so that the phrases two
fingerprints share tell how much the texts share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Phrases that a fingerprint keeps, each written in eight hexadecimal digits.
KEPT = 96
#: Longer phrases tell more about a text, so they count by the square of their bytes up to this length.
FULL_LENGTH = 24
#: Longer texts are parsed in parts of so many bytes, which changes the few phrases at the cuts.
PARSED = 1 << 20
#: Short texts are parsed together up to about so many bytes, which stay in a processor's cache.
TOGETHER = 1 << 18

_BASE = 0x9E3779B97F4A7C15  # odd, so that every power has an inverse modulo 2**64


def _powers(base: int) -> np.ndarray:
    steps = np.full(PARSED, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWER, _INVERSE = _powers(_BASE), _powers(pow(_BASE, -1, 2 ** 64))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Names spread evenly over 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _toss(before: np.ndarray, now: np.ndarray) -> np.ndarray:
    """Twice the place of the lowest bit in which neighbours differ, plus that bit of the latter."""
    differ = before ^ now
    lowest = differ & -differ
    return 2 * np.bitwise_count(lowest - differ.dtype.type(1)) + ((now & lowest) != 0)


_BYTE = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _cuts(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where phrases begin in a row of texts that begin at ``starts`` and repeat no symbol at once."""
    labels = symbols
    for _ in range(3 if symbols.dtype == np.uint8 else 4):  # leaves 6 different labels
        tossed = np.empty(len(labels), np.uint8)
        tossed[1:] = _toss(labels[:-1], labels[1:])
        tossed[starts] = labels[starts] & labels.dtype.type(1)
        labels = tossed
    peak = np.ones(len(labels), bool)
    peak[1:] = labels[1:] > labels[:-1]
    falls = labels[:-1] >= labels[1:]
    falls[starts[1:] - 1] = True  # the next text has no say
    peak[:-1] &= falls
    after = starts + 1
    peak[after[after < len(peak)]] = False
    peak[starts] = True
    return np.flatnonzero(peak)


def phrases(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Name, length in bytes and text number of every phrase of every level, single bytes left
    out. The texts together are at most ``PARSED`` bytes."""
    symbols = np.frombuffer(b"".join(texts), np.uint8)
    size = np.fromiter(map(len, texts), np.int64, len(texts))
    owners = np.flatnonzero(size)
    stops = np.cumsum(size)[owners]
    first = np.arange(len(symbols))  # the byte at which each symbol begins
    starts = stops - size[owners]
    names, lengths, of = [], [], []
    while len(owners):
        fresh = np.ones(len(symbols), bool)
        np.not_equal(symbols[1:], symbols[:-1], out=fresh[1:])
        fresh[starts] = True
        runs = np.flatnonzero(fresh)  # a repeated symbol and how often it stands there become one
        symbols, starts = symbols[runs], np.searchsorted(runs, starts)
        value = _BYTE[symbols] if symbols.dtype == np.uint8 else symbols.copy()
        value += (np.diff(runs, append=len(fresh)) - 1).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)

        cuts = _cuts(symbols, starts)
        value *= _POWER[:len(value)]
        symbols = _mixed(np.add.reduceat(value, cuts) * _INVERSE[cuts])
        first, starts = first[runs[cuts]], np.searchsorted(cuts, starts)
        count = np.diff(starts, append=len(symbols))
        size = np.diff(first, append=0)
        size[starts + count - 1] = stops - first[starts + count - 1]
        names.append(symbols)
        lengths.append(size)
        of.append(np.repeat(owners, count))
        # A text that has become a single phrase is done.
        more = np.repeat(count > 1, count)
        symbols, first = symbols[more], first[more]
        owners, stops, count = (x[count > 1] for x in (owners, stops, count))
        starts = np.cumsum(count) - count
    if not names:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(names), np.concatenate(lengths), np.concatenate(of)


def _ranked(names: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A number for each phrase: evenly random by name, and the smaller the more the phrase weighs."""
    weight = np.minimum(lengths, FULL_LENGTH).astype(np.float32) ** 2
    even = ((names >> np.uint64(40)).astype(np.float32) + np.float32(0.5)) * np.float32(2.0 ** -24)
    return (-np.log(even) / weight).view(np.uint32)  # positive floats sort like their bits


def fingerprints(texts: list[str | None]) -> list[str]:
    """The fingerprints of some texts; an empty or null text has an empty one."""
    parts, owner, found = [], [], [[] for _ in texts]

    def parse() -> None:
        names, lengths, of = phrases(parts)
        keys = np.sort((of.astype(np.uint64) << np.uint64(32)) | _ranked(names, lengths))
        keys = keys[np.diff(keys, prepend=~keys[:1]) != 0]
        ends = np.searchsorted(keys, np.arange(len(parts) + 1, dtype=np.uint64) << np.uint64(32))
        for k, part in enumerate(owner):
            found[part].append(keys[ends[k]:ends[k + 1]][:KEPT].astype(np.uint32))
        parts.clear()
        owner.clear()

    size = 0
    for k, text in enumerate(texts):
        body = (text or "").encode("utf-8", "surrogatepass")
        for at in range(0, len(body), PARSED):
            part = body[at:at + PARSED]
            if size and size + len(part) > TOGETHER:
                parse()
                size = 0
            parts.append(part)
            owner.append(k)
            size += len(part)
    parse()
    whole = (x[0] if len(x) == 1 else np.unique(np.concatenate([*x, np.zeros(0, np.uint32)]))[:KEPT] for x in found)
    return [x.astype(">u4").tobytes().hex() for x in whole]


@F.pandas_udf(StringType())
def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The fingerprint of a text column: up to ``KEPT`` phrases, eight hexadecimal digits each, in
    order. Equal texts have equal fingerprints; a null or empty text has an empty one."""
    for texts in batches:
        yield pd.Series(fingerprints(texts.tolist()), dtype=object)


def likeness(a: Column, b: Column) -> Column:
    """How much two fingerprinted texts share, from 0 to 1: twice the phrases both have, divided by
    those of one plus those of the other. It is estimated from the phrases that one fingerprint of
    both texts together would keep. Two empty fingerprints are alike."""
    one, other = (F.regexp_extract_all(F.coalesce(x, F.lit("")), F.lit("(.{8})")) for x in (a, b))
    kept = F.slice(F.array_sort(F.array_union(one, other)), 1, KEPT)
    shared = F.size(F.array_intersect(kept, F.array_intersect(one, other)))
    return F.when(F.size(kept) == 0, 1.0).otherwise(2 * shared / (F.size(kept) + shared))
