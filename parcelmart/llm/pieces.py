"""SentencePiece encoding and decoding for BPE models with byte fallback.

No piece of such a model runs from a word into the next one, so a text falls into chunks (white
space and the word after it) that are encoded independently. The chunks a task has not met yet
are concatenated and their suffixes sorted; a binary search then finds all places of every
piece at once. Each place is an edge from its first character to the one behind it. Edges are
taken in order of position and relaxed: an edge extends the encoding of the text before it if
its piece and the piece before it would not have been merged otherwise. Only one path through a
chunk satisfies this everywhere, and it is the one that merging by score arrives at.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from parcelmart.llm.names import unused

SPACE = "▁"  # how a model writes a space
CHUNK = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Chunks whose result a worker remembers; bounds its memory.
REMEMBERED = 150_000
#: Rows whose texts a worker handles at once; bounds its memory too.
ROWS = 200
#: Places for remembered pairs of pieces, a power of two; a new pair takes the place of an older one.
PAIRS = 1 << 21
#: Characters of a chunk up to which all chunks are relaxed at once; few chunks are longer.
TOGETHER = 48
#: Characters indexed at once.
INDEXED = 60_000
UNKNOWN, START, NONE = -1, -2, -3


def read_model(model_file: str) -> tuple[tuple[str, float, int], ...]:
    """(text, score, kind) of every piece. Models that change the text first, or that aren't BPE,
    are refused."""
    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(SentencePieceProcessor(model_file=model_file).serialized_model_proto())
    rules = model.normalizer_spec
    if (model.trainer_spec.model_type != model.trainer_spec.BPE or not model.trainer_spec.byte_fallback
            or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix):
        raise ValueError("only BPE models with byte fallback and unchanged text are supported")
    return tuple((p.piece, p.score, p.type) for p in model.pieces)


def spelled(model: tuple[tuple[str, float, int], ...]) -> list[bytes]:
    """The bytes that each piece stands for in a text."""
    kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
    return [bytes([int(p[3:5], 16)]) if kind == kinds.BYTE else b"" if kind == kinds.CONTROL else p.replace(SPACE, " ").encode()
            for p, _, kind in model]


def joined(ids: np.ndarray, of: list[bytes]) -> str:
    """The text of piece ids, without the space that encoding puts in front."""
    text = b"".join(map(of.__getitem__, ids.tolist())).decode("utf-8", "replace")
    return text[1:] if text[:1] == " " else text


class Codec:
    """Encodes and decodes with one model; remembers chunks it has met."""

    def __init__(self, model: tuple[tuple[str, float, int], ...]) -> None:
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        plain = [k for k, (_, _, kind) in enumerate(model) if kind == kinds.NORMAL]
        if any(SPACE in model[k][0].lstrip(SPACE) or (model[k][0][:2] == SPACE * 2 and model[k][0].strip(SPACE)) for k in plain):
            raise ValueError("a piece of this model spans several words")
        self._text = [p for p, _, _ in model]
        self._score = {model[k][0]: model[k][1] for k in plain}
        self._pieces, self._ids = np.array([model[k][0] for k in plain]), np.array(plain)
        self._behind = np.char.add(self._pieces, "\U0010ffff")  # sorts behind all that begins with the piece
        self._lengths = np.char.str_len(self._pieces)
        self._longest = int(self._lengths.max())
        back = {k: int(p[3:5], 16) for k, (p, _, kind) in enumerate(model) if kind == kinds.BYTE}
        self._byte = np.array(sorted(back, key=back.get))
        self._bytes = spelled(model)
        self._pairs, self._fits = np.full(PAIRS, -1, np.int64), np.zeros(PAIRS, bool)
        self.forget()

    def forget(self) -> None:
        #: Number of each chunk met; its piece ids lie together in one array.
        self._chunks: dict[str, int] = {}
        self._flat, self._count, self._first = np.empty(0, np.int32), np.empty(0, np.int32), np.empty(0, np.int64)

    def _merged(self, text: str) -> list[str]:
        """A short text after all merges, best score first and leftmost among equals."""
        parts, score = list(text), self._score
        while len(parts) > 1:
            found = [(score[ab], -i) for i in range(len(parts) - 1) if (ab := parts[i] + parts[i + 1]) in score]
            if not found:
                break
            i = -max(found)[1]
            parts[i: i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _fits_after(self, pair: int) -> bool:
        a, b = divmod(pair, len(self._text))
        left = [self._text[a - 2]] if a >= 2 else []
        return self._merged("".join([*left, self._text[b]])) == [*left, self._text[b]]

    def _fit(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether each piece can follow the one before it in an encoding."""
        pairs = (before + 2) * len(self._text) + piece
        place = (pairs * 0x9E3779B97F4A7C1) >> 20 & (PAIRS - 1)
        fits, new = self._fits[place], np.flatnonzero(self._pairs[place] != pairs)
        if len(new):
            pairs, first, at = np.unique(pairs[new], return_index=True, return_inverse=True)
            found = np.fromiter(map(self._fits_after, pairs.tolist()), bool, len(pairs))
            fits[new], place = found[at], place[new][first]
            self._pairs[place], self._fits[place] = pairs, found
        return fits

    def _relax_rest(self, begin: np.ndarray, end: np.ndarray, piece: np.ndarray, last: np.ndarray, came: np.ndarray) -> None:
        """Relax the edges of long chunks one by one, as there are too few to take many at once."""
        known: dict[int, bool] = {}
        reached, size = {}, len(self._text)
        for a, b, p in zip(begin.tolist(), end.tolist(), piece.tolist()):
            if (before := reached.get(a)) is None:
                before = reached[a] = int(last[a])
            if before == NONE:
                continue
            if p != UNKNOWN:
                pair = ((START if before == UNKNOWN else before) + 2) * size + p
                if (fits := known.get(pair)) is None:
                    fits = known[pair] = self._fits_after(pair)
                if not fits:
                    continue
            reached[b] = last[b] = p
            came[b] = a

    def _learn(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all chunks in a row, and how many belong to each, from one index over all."""
        size = np.array([len(c) for c in chunks])
        start = np.cumsum(size) - size
        text = np.frombuffer("".join(chunks).encode("utf-32-le", "surrogatepass"), np.uint32)
        padded = np.concatenate([text, np.zeros(self._longest, np.uint32)])
        # A piece never reaches beyond its own length, so that many characters order the suffixes well enough.
        suffixes = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, self._longest)[: len(text)])
        suffixes = suffixes.view(f"U{self._longest}").ravel()
        order = np.argsort(suffixes, kind="stable")
        suffixes = suffixes[order]
        low = np.searchsorted(suffixes, self._pieces)
        high = np.searchsorted(suffixes, self._behind)

        places = high - low
        which = np.repeat(np.arange(len(places)), places)
        begin = order[np.repeat(low - (np.cumsum(places) - places), places) + np.arange(len(which))]
        chunk_start, chunk_end = np.repeat(start, size), np.repeat(start + size, size)
        inside = begin + self._lengths[which] <= chunk_end[begin]
        which, begin = which[inside], begin[inside]
        # Characters without a piece of their own lead on as unknown ones.
        without = np.ones(len(text), bool)
        without[begin[self._lengths[which] == 1]] = False
        alone = np.flatnonzero(without)
        begin = np.concatenate([begin, alone])
        piece = np.concatenate([self._ids[which], np.full(len(alone), UNKNOWN)])
        end = begin + np.concatenate([self._lengths[which], np.ones(len(alone), np.int64)])

        # Position p + chunk number keeps the end of a chunk apart from the start of the next one.
        number = np.repeat(np.arange(len(chunks)), size)
        shift = number[begin]
        offset = begin - chunk_start[begin]
        by_offset = np.argsort(offset, kind="stable")
        begin, end, piece, offset = (begin + shift)[by_offset], (end + shift)[by_offset], piece[by_offset], offset[by_offset]
        last, came = np.full(len(text) + len(chunks), NONE), np.zeros(len(text) + len(chunks), np.int64)
        last[start + np.arange(len(chunks))] = START
        cuts = np.flatnonzero(np.diff(offset)) + 1
        many = int(np.searchsorted(offset, TOGETHER))
        for a, b in zip([0, *cuts], [*cuts, len(offset)]):
            if a >= many:
                break
            before, p = last[begin[a:b]], piece[a:b]
            ok = before != NONE
            known = ok & (p != UNKNOWN)
            # Nothing merges across an unknown character.
            ok[known] = self._fit(np.where(before[known] == UNKNOWN, START, before[known]), p[known])
            last[end[a:b][ok]], came[end[a:b][ok]] = p[ok], begin[a:b][ok]
        self._relax_rest(begin[many:], end[many:], piece[many:], last, came)

        # Back from the end of every chunk at once, along the edges taken.
        first, at, path = start + np.arange(len(chunks)), start + size + np.arange(len(chunks)), np.zeros(len(last), bool)
        while len(at) > 8:
            path[at] = True
            at = came[at]
            at = at[last[at] != START]
        for k in at.tolist():  # the few longest chunks
            while last[k] != START:
                path[k] = True
                k = came[k]
        places = np.flatnonzero(path)
        ids, owner = last[places], np.searchsorted(first, places, "right") - 1
        unknown = ids == UNKNOWN
        code = text[places[unknown] - owner[unknown] - 1]
        length = np.ones(len(ids), np.int64)
        length[unknown] += (code > 0x7F).astype(int) + (code > 0x7FF) + (code > 0xFFFF)
        ids, owner = np.repeat(ids, length), np.repeat(owner, length)
        spelled = code.tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass")
        ids[ids == UNKNOWN] = self._byte[np.frombuffer(spelled, np.uint8)]
        return ids, np.bincount(owner, minlength=len(chunks))

    def _remember(self, chunks: list[str]) -> None:
        ids, count = self._learn(chunks)
        known = len(self._chunks)
        self._chunks.update(zip(chunks, range(known, known + len(chunks))))
        self._flat = np.concatenate([self._flat, ids.astype(np.int32)])
        self._count = np.concatenate([self._count, count.astype(np.int32)])
        self._first = np.cumsum(self._count, dtype=np.int64) - self._count

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, and how many belong to each text."""
        split = [CHUNK.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        new = set(chain.from_iterable(split)).difference(self._chunks)
        if len(self._chunks) + len(new) > REMEMBERED:
            self.forget()
            new = set(chain.from_iterable(split))
        some, count = [], 0
        for c in sorted(new):
            some.append(c)
            count += len(c)
            if count >= INDEXED:
                self._remember(some)
                some, count = [], 0
        if some:
            self._remember(some)
        chunk = np.fromiter(map(self._chunks.__getitem__, chain.from_iterable(split)), np.int64)
        count = self._count[chunk]
        ids = self._flat[np.repeat(self._first[chunk] - (np.cumsum(count) - count), count) + np.arange(count.sum())]
        ends = np.r_[0, np.cumsum(count)][np.cumsum([0, *map(len, split)])]
        return ids, np.diff(ends)

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids, without the space that encoding puts in front."""
        return joined(ids, self._bytes)


@lru_cache(maxsize=1)
def _codec(model: tuple) -> Codec:
    """One per Python worker, so that later tasks profit from pairs of pieces already tried."""
    return Codec(model)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (b.slice(at, ROWS) for b in batches for at in range(0, b.num_rows, ROWS))


def _with_pieces(batches: Iterator[pa.RecordBatch], model: tuple, into: str) -> Iterator[pa.RecordBatch]:
    """The last column's texts replaced by their piece ids and whether these give the text back."""
    codec = _codec(model)
    for part in _slices(batches):
        texts = part.columns[-1].to_pylist()
        ids, count = codec.encode(texts)
        ends = np.r_[0, np.cumsum(count)]
        same = [codec.decode(ids[a:b]) == (t or "") for t, a, b in zip(texts, ends, ends[1:])]
        pieces = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))
        yield pa.RecordBatch.from_arrays([*part.columns[:-1], pieces, pa.array(same, pa.bool_())],
                                         [*part.schema.names[:-1], into, "restored"])
    codec.forget()  # Spark may give this worker another step's task next, and a new one to encoding


def _with_texts(batches: Iterator[pa.RecordBatch], model: tuple, into: str) -> Iterator[pa.RecordBatch]:
    """The last column's piece ids replaced by their text."""
    of_piece = spelled(model)
    for part in _slices(batches):
        texts = [joined(x.values.to_numpy(zero_copy_only=False), of_piece) if x.is_valid else "" for x in part.columns[-1]]
        yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], [*part.schema.names[:-1], into])


def encode(docs: DataFrame, model_file: str, text_col: str = "text", into: str = "pieces") -> DataFrame:
    """The given rows with the piece ids of their text as ``into`` and, as ``restored``, whether
    decoding them gives the text back (both replace columns of that name). A null or empty text
    has no pieces. Only a text that itself holds the mark a model uses for spaces isn't restored."""
    shared = docs.sparkSession.sparkContext.broadcast(read_model(model_file))  # bounded by the vocabulary
    text = unused(docs, "given_text")
    source = docs.withColumn(text, F.col(text_col)).drop(into, "restored")
    return source.mapInArrow(lambda batches: _with_pieces(batches, shared.value, into),
                             source.drop(text).schema.add(into, ArrayType(IntegerType())).add("restored", BooleanType()))


def decode(encoded: DataFrame, model_file: str, pieces_col: str = "pieces", into: str = "decoded") -> DataFrame:
    """The given rows with the text of their piece ids as ``into``; null ids decode to an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_model(model_file))
    given = unused(encoded, "given_pieces")
    source = encoded.withColumn(given, F.col(pieces_col))
    source = source.drop(into)
    return source.mapInArrow(lambda batches: _with_texts(batches, shared.value, into), source.drop(given).schema.add(into, StringType()))
