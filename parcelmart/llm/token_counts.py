"""Exact token counts of whole texts under a byte-level BPE vocabulary.

Most pre-tokens are themselves vocabulary entries. Before the corpus is read, every entry is
encoded on its own once, which proves which strings always come out as one token. In the
corpus these pre-tokens are only counted; byte pairs are merged for the remaining ones, and
each task remembers their lengths.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

#: How byte-level BPE splits a text before merging (published with the vocabulary).
PRE_TOKEN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
             r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: The vocabulary writes a byte as the character of its own number where that one is visible, and
#: the others as characters from 256 on, in order.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_NAMES = {b: chr(256 + k) for k, b in enumerate(b for b in range(256) if b not in _VISIBLE)}
#: Pre-tokens whose length a task remembers, and how long they may be; bounds its memory.
REMEMBERED, REMEMBERED_CHARS = 500_000, 100


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Vocabulary strings that are one pre-token and encode, alone, as exactly one token."""
    pattern = regex.compile(PRE_TOKEN)
    strings = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]
    strings = [s for s in strings if s and "�" not in s and pattern.findall(s) == [s]]
    codes = tokenizer.encode_batch(strings, add_special_tokens=False)
    return frozenset(s for s, code in zip(strings, codes) if len(code.ids) == 1)


class Counter:
    """Counts a text's tokens as the tokenizer itself would, without adding special tokens."""

    def __init__(self, tokenizer: Tokenizer, whole: frozenset[str]) -> None:
        added: list[AddedToken] = list(tokenizer.get_added_tokens_decoder().values())
        if any(t.lstrip or t.rstrip or t.single_word or t.normalized for t in added):
            raise ValueError("added tokens that depend on their surroundings are not supported")
        names = sorted((t.content for t in added), key=len, reverse=True)
        self._special = regex.compile("|".join(map(regex.escape, names))) if names else None
        self._find, self._whole, self._tokenizer = regex.compile(PRE_TOKEN).findall, whole, tokenizer
        self._merge = tokenizer.model.tokenize
        self._more: dict[str, int] = {}
        self._same: set[str] = set()
        self._odd: set[str] = set()

    def _classify(self, characters: set[str]) -> None:
        # Unicode versions differ in what recent characters are; those are left to the tokenizer.
        for c in characters:
            probe = f"a{c}1 {c} {c}{c}b"
            same = len(self._find(probe)) == len(self._tokenizer.pre_tokenizer.pre_tokenize_str(probe))
            (self._same if same else self._odd).add(c)

    def __call__(self, text: str | None) -> int:
        if not text:
            return 0
        characters = set(text)
        if not characters <= self._same:
            self._classify(characters - self._same - self._odd)
            if characters & self._odd:
                return len(self._tokenizer.encode(text, add_special_tokens=False).ids)
        parts = self._special.split(text) if self._special else [text]
        return len(parts) - 1 + sum(map(self._plain, parts))

    def _plain(self, text: str) -> int:
        found, whole, more = self._find(text), self._whole, self._more
        rest = [x for x in found if x not in whole]
        lengths = {x: len(self._merge(x.encode().decode("latin-1").translate(BYTE_NAMES))) - 1
                   for x in set(rest).difference(more)}
        total = len(found) + sum([more[x] if x in more else lengths[x] for x in rest])
        if len(more) > REMEMBERED:
            more.clear()
        more.update((x, n) for x, n in lengths.items() if len(x) <= REMEMBERED_CHARS)
        return total


@lru_cache(maxsize=1)
def _counter(model: str, whole: frozenset[str]) -> Counter:
    """One counter per Python worker, so that later tasks profit from what earlier ones merged."""
    return Counter(Tokenizer.from_str(model), whole)


def token_counts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row. A null text counts as empty;
    the name of a special token inside a text is one token, as the tokenizer has it by default."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    # Bounded by the vocabulary. Sent as text, since executors may not see the driver's files.
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer.to_str(), whole_tokens(tokenizer)))

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        count = _counter(*shared.value)
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "n_bytes": b["n_bytes"], "n_tokens": [count(t) for t in b["text"]]})

    text = F.coalesce(F.col(text_col), F.lit(""))
    source = docs.select(F.col(id_col).alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    return source.mapInPandas(of, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")
