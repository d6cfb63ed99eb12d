"""Benchmark decontamination: find test items that were copied, whole or edited, into documents.

A first pass over the documents counts the items' n-grams of up to three words. At every place of
an item the shortest n-gram that is rare in the documents becomes a seed. Common triples are seeds
only for items that edits could leave without a rare one. Wherever a second pass meets a seed,
Smith-Waterman alignment places the copy; from there the alignment is extended to both ends of
the item, so that words cut off by changed, missing or added ones still count.

The test items are the small side. They are handled in blocks of bounded size, each in two passes
over the documents, so what is sent to the tasks does not grow with either table, and no document
text is shuffled.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelmart.llm.names import unused

WORD = re.compile(r"\w+")
SEED_WORDS = 3
#: An n-gram is rare if it makes up no more than this share of the places in all documents.
RARE = 1e-7
#: Points for a right word; a wrong, missing or added one costs 1. High enough that a right word
#: behind several added ones still counts, low enough that words far from the copy do not.
RIGHT = 5
#: Words of test items handled in one go; an item is never split. Keeps word numbers below 2**21.
WORDS_AT_ONCE = 1_000_000
#: Words of documents numbered together, and cells aligned at once, inside a task; they bound its memory.
WORDS_TOGETHER, CELLS_AT_ONCE = 100_000, 4_000_000


def _grams(words: np.ndarray) -> list[np.ndarray]:
    """A number for the one, two and three words from each place on; 0 where one is unknown."""
    one = words << 42
    two = np.where((one[:-1] > 0) & (words[1:] > 0), one[:-1] | words[1:] << 21, 0)
    return [one, two, np.where((two[:-1] > 0) & (words[2:] > 0), two[:-1] | words[2:], 0)]


class _Items:
    """A block of test items with their words as numbers from 1 on."""

    def __init__(self, ids: list, items: list[list[str]]) -> None:
        self.ids = ids
        self.number = {w: k for k, w in enumerate(sorted({w for words in items for w in words}), 1)}
        self.words = [self.of(words) for words in items]
        self.grams = np.unique(np.concatenate([g for words in self.words for g in _grams(words)]))

    def of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.number.get, words, repeat(0)), np.int64, len(words))

    def numbered(self, texts: pd.Series) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Texts in groups: the row of the first one, where each begins and the last ends, and the numbers
        of all their words, 0 for unknown ones and after each text."""
        first, starts, found = 0, [0], []
        for row, text in enumerate(texts, 1):
            found += [self.of(_words(text)), np.zeros(1, np.int64)]
            starts.append(starts[-1] + len(found[-2]) + 1)
            if starts[-1] > WORDS_TOGETHER or row == len(texts):
                yield first, np.array(starts), np.concatenate(found)
                first, starts, found = row, [0], []

    def seeds(self, rare: np.ndarray) -> _Seeds:
        """Seeds of all items, given which of ``grams`` are rare."""
        found = []
        for k, words in enumerate(self.words):
            grams = _grams(words)
            size = np.zeros(len(words), int)
            for n in (3, 2, 1):
                size[: len(grams[n - 1])][rare[np.searchsorted(self.grams, grams[n - 1])]] = n
            apart = free = 0
            for at in np.flatnonzero(size):
                if at >= free:
                    apart, free = apart + 1, at + size[at]
            if apart <= len(words) // 2:  # edits of every second word could hit all rare seeds
                size[: len(grams[2])][size[: len(grams[2])] == 0] = 3
            for n in (1, 2, 3):
                inside = np.flatnonzero(size == n)
                found.append(np.stack([grams[n - 1][inside], np.full(len(inside), k), inside]))
        return _Seeds(*np.concatenate(found, axis=1), np.array([len(words) for words in self.words]))


class _Seeds:
    """Seeds in order of their numbers, each with its item and its place there."""

    def __init__(self, gram: np.ndarray, item: np.ndarray, inside: np.ndarray, sizes: np.ndarray) -> None:
        order = np.argsort(gram, kind="stable")
        self.gram, self.item, self.inside, self.sizes = gram[order], item[order], inside[order], sizes

    def places(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Text, item and stretch of the text, counted in lengths of the item, for every copy that a
        seed points to; the stretch is where the copy would begin."""
        out = [np.empty(0, np.int64)]
        for grams in _grams(words):
            known = np.flatnonzero(grams)
            first = np.searchsorted(self.gram, grams[known])
            hit = self.gram[np.minimum(first, len(self.gram) - 1)] == grams[known]
            known, first = known[hit], first[hit]
            n = np.searchsorted(self.gram, grams[known], "right") - first
            text = np.searchsorted(starts, known, "right") - 1
            for some in np.split(np.arange(len(known)), np.flatnonzero(np.diff(np.cumsum(n) // CELLS_AT_ONCE)) + 1):
                times = n[some]
                at = np.repeat(first[some] - np.cumsum(times) + times, times) + np.arange(times.sum())
                k = self.item[at]
                part = (np.repeat((known - starts[text])[some], times) - self.inside[at]) // self.sizes[k]
                # A copy may lack its beginning, so -1 is possible.
                out.append(np.unique(np.repeat(text[some], times) << 46 | k << 27 | part + 1))
        all_places = np.unique(np.concatenate(out))
        return np.stack([all_places >> 46, all_places >> 27 & 0x7FFFF, (all_places & 0x7FFFFFF) - 1], axis=1)


def _words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def _blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[_Items]:
    """Items of at least three words, in blocks; the driver holds one partition at a time."""
    ids, items, size = [], [], 0
    for r in benchmark.select(item_col, text_col).toLocalIterator():
        words = _words(r[1])
        if len(words) >= SEED_WORDS:
            ids.append(r[0]), items.append(words)
            size += len(words)
        if size >= WORDS_AT_ONCE:
            yield _Items(ids, items)
            ids, items, size = [], [], 0
    if ids:
        yield _Items(ids, items)


def _rare(texts: DataFrame, items: _Items, share: float) -> np.ndarray:
    """Which of the items' n-grams make up at most ``share`` of the places in all texts."""
    shared = texts.sparkSession.sparkContext.broadcast(items)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        t = shared.value
        total = np.zeros(len(t.grams) + 1, np.int64)  # the last one counts places
        for b in batches:
            for _, starts, words in t.numbered(b["text"]):
                total[-1] += len(words) - len(starts) + 1
                grams = np.concatenate(_grams(words))
                grams = grams[grams > 0]
                at = np.searchsorted(t.grams, grams)
                at = at[t.grams[np.minimum(at, len(t.grams) - 1)] == grams]
                np.add.at(total, at, 1)
        found = np.flatnonzero(total)
        yield pd.DataFrame({"gram": found, "n": total[found]})

    counts = texts.mapInPandas(counted, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(len(items.grams) + 1, np.int64)  # as long as a block's n-grams, whatever the documents
    total[counts["gram"].to_numpy(np.int64)] = counts["n"]
    return total[:-1] <= share * total[-1]


def place(item: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smith-Waterman alignment of an item with each window (rows of word numbers): how many words of
    the item and of the window lie before the end of the best local alignment."""
    slope, every = np.arange(windows.shape[1] + 1), np.arange(len(windows))
    row = np.zeros((len(windows), len(slope)), np.int64)
    best, ends = np.zeros((3, len(windows)), np.int64), np.zeros((3, len(windows)), np.int64)
    for k, word in enumerate(item, 1):
        new = np.maximum(row - 1, 0)  # the item's word is missing, or the alignment begins here
        new[:, 1:] = np.maximum(new[:, 1:], row[:, :-1] + np.where(windows == word, RIGHT, -1))
        row = np.maximum.accumulate(new + slope, axis=1) - slope  # words of the window left out
        at = row.argmax(axis=1)
        ends[:] = row[every, at], np.full(len(windows), k), at
        best = np.where(ends[0] > best[0], ends, best)
    return best[1], best[2]


def extend(items: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best alignment of each whole row of ``items`` with the beginning of the same row of ``windows``:
    how many words agree, and after how many words of the window it ends."""
    # Score and agreeing words travel in one number, the score in the upper part.
    unit = 1 << 20
    slope = np.arange(windows.shape[1] + 1) * unit
    row = np.tile(-slope, (len(windows), 1))
    for word in items.T:
        new = row - unit
        new[:, 1:] = np.maximum(new[:, 1:], row[:, :-1] + np.where(windows == word[:, None], RIGHT * unit + 1, -unit))
        row = np.maximum.accumulate(new + slope, axis=1) - slope
    end = row.argmax(axis=1)
    return row[np.arange(len(row)), end] % unit, end


def _from(rows: np.ndarray, start: np.ndarray, step: int, length: int, beyond: int) -> np.ndarray:
    """``length`` words of each row from its own start on, forwards or backwards; ``beyond`` past its ends."""
    at = start[:, None] + step * np.arange(length)
    inside = (at >= 0) & (at < rows.shape[1])
    return np.where(inside, np.take_along_axis(rows, np.where(inside, at, 0), axis=1), beyond)


def align(item: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many of the item's words agree with each window once the alignment that Smith-Waterman
    places is extended to both ends of the item, and after how many words of the window it ends."""
    upto, end = place(item, windows)
    items, width = np.tile(item, (len(windows), 1)), windows.shape[1]
    # Words beyond a row's end (-3 and -2) agree with nothing.
    before, _ = extend(_from(items, upto - 1, -1, upto.max(), -3), _from(windows, end - 1, -1, width, -2))
    after, more = extend(_from(items, upto, 1, len(item) - upto.min(), -3), _from(windows, end, 1, width, -2))
    return before + after, end + more


def contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, id_col: str = "doc_id",
                 text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                 rare: float = RARE) -> DataFrame:
    """``doc_id``, ``item_id``, ``similarity`` and ``last_word`` for each document and test item where
    at least ``similarity`` of the item's words appear in one alignment; ``last_word`` is the place
    in the document where the best one ends.

    Words are compared in lower case and without punctuation. A copy must still hold three successive
    words of the item, or one or two that make up at most the share ``rare`` of the documents. Items
    of fewer than three words, null or empty ones match nothing; null documents contain nothing.
    Rows that repeat a document and an item are returned once."""
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kinds = [source.schema["doc_id"].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString()]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, similarity double, last_word long"
    result = spark.createDataFrame([], schema)
    for items in _blocks(benchmark, item_col, item_text_col):
        shared = spark.sparkContext.broadcast((items, items.seeds(_rare(source.select("text"), items, rare))))

        def aligned(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            t, seeds = shared.value
            for b in batches:
                found = _aligned(b["text"], t, seeds, similarity)
                yield pd.DataFrame({"doc_id": b["doc_id"].to_numpy()[np.array([d for d, *_ in found], int)],
                                    "item_id": [t.ids[k] for _, k, *_ in found],
                                    "similarity": [s for *_, s, _ in found], "last_word": [e for *_, e in found]})

        result = result.unionByName(source.mapInPandas(aligned, schema))
    return result.groupBy("doc_id", "item_id").agg(
        F.max("similarity").alias("similarity"), F.max_by("last_word", F.struct("similarity", "last_word")).alias("last_word"))


def _aligned(texts: pd.Series, t: _Items, seeds: _Seeds, similarity: float) -> list[tuple]:
    """(row, item, similarity, last word) of every copy in a batch of texts."""
    windows: dict[int, list[tuple[int, int, np.ndarray]]] = defaultdict(list)
    out = []

    def flush() -> None:
        for k, found in windows.items():
            matched, end = align(t.words[k], np.stack([w for *_, w in found]))
            share = matched / len(t.words[k])
            out.extend((found[i][0], k, float(share[i]), found[i][1] + int(end[i]) - 1)
                       for i in np.flatnonzero(share >= similarity - 1e-9))
        windows.clear()

    cells, present = 0, np.zeros(len(t.number) + 2, bool)  # the first: unknown words; the last: no word
    for row, starts, together in t.numbered(texts):
        for text, k, part in seeds.places(together, starts).tolist():
            # The copy begins in this stretch of the document; words may have been added to it.
            words, size = together[starts[text]: starts[text + 1] - 1], len(t.words[k])
            start = part * size - size // 2
            window = np.full(3 * size, -1, np.int64)
            a, b = max(0, start), min(len(words), start + 3 * size)
            window[a - start: b - start] = words[a:b]
            present[window] = True
            enough = present[t.words[k]].sum() >= (similarity - 1e-9) * size
            present[window] = False
            if not enough:  # no alignment can find words that are not there
                continue
            windows[k].append((row + text, start, window))
            cells += 3 * size
            if cells > CELLS_AT_ONCE:
                flush()
                cells = 0
    flush()
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, text_col: str = "text") -> DataFrame:
    """The given rows, all columns as they are, without those that contain a copied test item. Only
    the text decides, so ids may be missing or repeated."""
    key = unused(docs, "text_key")
    keyed = docs.withColumn(key, F.unhex(F.sha2(F.col(text_col), 256)))
    found = contaminated(keyed, benchmark, similarity, key, text_col).select(F.col("doc_id").alias("_leak")).distinct()
    return keyed.join(found, keyed[key] == found["_leak"], "left_anti").drop(key)
