"""SimHash near-duplicates found through a generalised pigeonhole search.

A fingerprint has 64 bits; two documents are linked when at most ``max_bits`` of them differ.
To find the links without comparing all pairs, the bits are dealt into parts. If part i may
differ in up to t(i) bits and the values t(i) + 1 add up to ``max_bits`` + 1, then any linked
pair stays within t(i) bits in at least one part. Correlated bits go to the same part, and
the t(i) are chosen by dynamic programming so that the expected number of probes and
candidates, estimated from statistics over all fingerprints, is smallest. Each fingerprint is
then filed under its part values, probes the values within reach, and every candidate pair is
verified on all 64 bits.

Documents with equal fingerprints are searched for once. Candidates of one key are compared
inside a task, which hands on one link per fingerprint to its local group, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelmart.llm.components import connected_components
from parcelmart.llm.names import unused
from parcelmart.session import checkpoint_dir

BITS, BLOCK = 64, 8
#: Candidates compared at once inside a task; bounds its memory.
PAIRS_AT_ONCE = 2_000_000
#: Keys with more fingerprints than this are searched by absorption instead of pair by pair.
CROWDED = 2_000
#: Keys with more fingerprints than this are dealt out to several tasks.
LARGE = 20_000
#: Comparisons in memory that take as long as one more row to shuffle and sort.
ROW_COST = 100


def fingerprint(body: bytes, shingle_words: int) -> int:
    """SimHash of a text's word shingles as a signed 64-bit integer; 0 for a text without words."""
    words = body.lower().split()  # of bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    last = max(0, len(words) - shingle_words)
    starts = [0, *ends[:last].tolist()]
    stops = (ends[min(shingle_words, len(words)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], 42) for a, b in zip(starts, stops)])
    count = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 8 << 16):
        part = np.frombuffer(hashes[at: at + (8 << 16)], np.uint8).reshape(-1, 8)
        count += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(count * 2 > len(stops)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fp`` for every row; a null text counts as empty."""
    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "fp": [fingerprint(x, shingle_words) for x in b["body"]]})

    body = F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("body")
    source = docs.select(F.col(id_col).alias("doc_id"), body)
    return source.mapInPandas(of, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, fp long")


def _bits(fps: np.ndarray) -> np.ndarray:
    """One row per fingerprint, one column per bit; column k is the bit of value 2**k."""
    return np.unpackbits(fps.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _take(fps: np.ndarray, bits: list[int]) -> np.ndarray:
    """The given bits of each fingerprint, packed into an integer."""
    value = np.zeros(len(fps), np.uint64)
    for k, bit in enumerate(bits):
        value |= ((fps.view(np.uint64) >> np.uint64(bit)) & np.uint64(1)) << np.uint64(k)
    return value


def correlated_blocks(fps: DataFrame) -> list[list[int]]:
    """The 64 bits in eight blocks of eight; each block holds bits that tend to agree or to differ."""
    def together(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS + 1, BITS + 1))
        for b in batches:
            ones = np.column_stack([_bits(b["fp"].to_numpy()), np.ones(len(b), np.uint8)]).astype(np.float32)
            total += ones.T @ ones
        yield pd.DataFrame({"i": np.repeat(np.arange(BITS + 1), BITS + 1), "j": np.tile(np.arange(BITS + 1), BITS + 1),
                            "n": total.ravel().astype(np.int64)})

    rows = fps.select("fp").mapInPandas(together, "i int, j int, n long").groupBy("i", "j").agg(F.sum("n").alias("n"))
    both = np.zeros((BITS + 1, BITS + 1))
    for r in rows.collect():  # 65 x 65 sums, whatever the input
        both[r["i"], r["j"]] = r["n"]
    share = both / max(both[BITS, BITS], 1)
    mean = share[BITS, :BITS]
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    related = np.abs((share[:BITS, :BITS] - np.outer(mean, mean)) / np.outer(spread, spread))
    left, blocks = set(range(BITS)), []
    while left:
        block = [max(left, key=lambda i: (sum(related[i, j] for j in left), -i))]
        left.remove(block[0])
        while len(block) < BLOCK:
            block.append(max(left, key=lambda i: (sum(related[i, j] for j in block), -i)))
            left.remove(block[-1])
        blocks.append(block)
    return blocks


def _distances(fps: DataFrame, blocks: list[list[int]]) -> list[np.ndarray]:
    """For each block: the share of all pairs that differ there in exactly 0, 1, ... 8 bits."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(blocks), 1 << BLOCK), np.int64)
        for b in batches:
            values = b["fp"].to_numpy()
            for k, bits in enumerate(blocks):
                total[k] += np.bincount(_take(values, bits).astype(np.int64), minlength=1 << BLOCK)
        k, value = np.nonzero(total)
        yield pd.DataFrame({"k": k, "value": value, "n": total[k, value]})

    rows = fps.select("fp").mapInPandas(counted, "k int, value int, n long").groupBy("k", "value").agg(F.sum("n").alias("n"))
    seen = np.zeros((len(blocks), 1 << BLOCK))
    for r in rows.collect():  # 8 x 256 counts, whatever the input
        seen[r["k"], r["value"]] = r["n"]
    every = np.arange(1 << BLOCK)
    differ = np.bitwise_count(every[:, None] ^ every[None, :])
    out = []
    for n in seen:
        pairs = np.outer(n, n) / max(n.sum(), 1) ** 2
        out.append(np.bincount(differ.ravel(), weights=pairs.ravel(), minlength=BLOCK + 1))
    return out


def choose_parts(blocks: list[list[int]], distances: list[np.ndarray], rows: int,
                 max_bits: int) -> list[tuple[list[int], int]]:
    """Parts with their thresholds, as (bits, differing bits allowed), of the least expected cost:
    one unit for every candidate and ``ROW_COST`` for every probe. Parts without a threshold are left out."""
    best: tuple[float, list[tuple[list[int], int]]] = (float("inf"), [])
    for count in range(1, len(blocks) + 1):
        groups = [g.tolist() for g in np.array_split(np.arange(len(blocks)), count)]
        #: cheapest[u]: cost and parts after the parts so far have used up u of max_bits + 1.
        cheapest: dict[int, tuple[float, list[tuple[list[int], int]]]] = {0: (0.0, [])}
        for group in groups:
            bits, share = [b for k in group for b in blocks[k]], np.ones(1)
            for k in group:
                share = np.convolve(share, distances[k])
            after = dict(cheapest)  # the part is skipped
            for used, (cost, parts) in cheapest.items():
                for t in range(min(max_bits - used, len(bits)) + 1):
                    probes = sum(comb(len(bits), d) for d in range(t + 1))
                    total = cost + ROW_COST * rows * probes + rows * rows / 2 * share[: t + 1].sum()
                    if total < after.get(used + t + 1, (float("inf"),))[0]:
                        after[used + t + 1] = (total, [*parts, (bits, t)])
            cheapest = after
        best = min(best, cheapest.get(max_bits + 1, best), key=lambda x: x[0])
    return best[1]


def _roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of the links (a, b) and the smallest node each is connected to."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y, root = at[: len(a)], at[len(a):], np.arange(len(nodes))
    while True:
        low, before = np.minimum(root[x], root[y]), root.copy()
        np.minimum.at(root, before[x], low)
        np.minimum.at(root, before[y], low)
        root = root[root]
        if np.array_equal(root, before):
            return nodes, nodes[root]


def _absorb(fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect a crowded key: whatever is near a visited fingerprint joins its group
    and is never compared with that group again."""
    rest, a, b = np.unique(fps), [], []
    while len(rest):
        first, queue, rest = rest[0], [rest[0]], rest[1:]
        while queue and len(rest):
            near = np.bitwise_count(rest.view(np.uint64) ^ np.uint64(queue.pop().view(np.uint64))) <= max_bits
            if near.any():
                found, rest = rest[near], rest[~near]
                queue.extend(found)
                a.append(found)
                b.append(np.full(len(found), first))
    return (np.concatenate(a), np.concatenate(b)) if a else (np.empty(0, np.int64), np.empty(0, np.int64))


def _verified(keys: np.ndarray, probe: np.ndarray, fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among whole keys, rows sorted by key with filed fingerprints before probing ones."""
    start = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    size = np.diff(np.r_[start, len(keys)])
    filed = np.add.reduceat(~probe, start)
    a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    crowded = np.flatnonzero((filed > 0) & (size > CROWDED))
    for k in crowded:
        x, y = _absorb(fps[start[k]: start[k] + size[k]], max_bits)
        a.append(x), b.append(y)
    # Each row meets the filed rows before it in its key.
    meets = np.minimum(np.arange(len(keys)) - np.repeat(start, size), np.repeat(filed, size))
    meets[np.isin(np.repeat(np.arange(len(start)), size), crowded)] = 0
    first, upto = np.repeat(start, size), np.cumsum(meets)
    at = 0
    while at < len(keys):
        to = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + PAIRS_AT_ONCE, "right")))
        n = meets[at:to]
        row = np.repeat(np.arange(at, to), n)
        other = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        near = np.bitwise_count(fps[row].view(np.uint64) ^ fps[other].view(np.uint64)) <= max_bits
        a.append(fps[row[near]]), b.append(fps[other[near]])
        at = to
    return np.concatenate(a), np.concatenate(b)


def linked_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints ``fp`` within ``max_bits`` bits of
    each other, directly or through further links of the result."""
    blocks = correlated_blocks(distinct)
    parts = choose_parts(blocks, _distances(distinct, blocks), distinct.count(), max_bits)

    def entries(probing: bool) -> DataFrame:
        def filed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                fps = batch["fp"].to_numpy()
                for k, (bits, t) in enumerate(parts):
                    value = _take(fps, bits)
                    yield pd.DataFrame({"part": k, "key": value.view(np.int64), "probe": False, "fp": fps})
                    for d in range(1, t + 1 if probing else 1):
                        for flip in combinations(range(len(bits)), d):
                            near = value ^ np.uint64(sum(1 << x for x in flip))
                            once = near < value  # the other one of the pair need not probe
                            yield pd.DataFrame({"part": k, "key": near[once].view(np.int64), "probe": True, "fp": fps[once]})

        return distinct.select("fp").mapInPandas(filed, "part long, key long, probe boolean, fp long")

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        a, b = np.empty(0, np.int64), np.empty(0, np.int64)

        def more(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
            # Part and key together identify a group; a change of either starts a new one.
            group = (rows[["part", "key"]] != rows[["part", "key"]].shift()).any(axis=1).cumsum().to_numpy()
            x, y = _verified(group, rows["probe"].to_numpy(), rows["fp"].to_numpy(), max_bits)
            return _roots(np.concatenate([a, x]), np.concatenate([b, y]))

        for batch in batches:
            last = batch.iloc[-1]
            same = ((batch["part"] == last["part"]) & (batch["key"] == last["key"])).to_numpy()
            cut = len(batch) - int(same.sum())
            if cut == 0 and held and tuple(held[-1].iloc[-1][["part", "key"]]) == (last["part"], last["key"]):
                held.append(batch)
                continue
            whole = pd.concat([*held, batch.iloc[:cut]], ignore_index=True)
            if len(whole):
                a, b = more(whole)
            held = [batch.iloc[cut:]]
        if held:
            a, b = more(pd.concat(held, ignore_index=True))
        yield pd.DataFrame({"a": a, "b": b})

    rows = entries(probing=True)
    large = (entries(probing=False).groupBy("part", "key").agg(F.ceil(F.count(F.lit(1)) / LARGE).alias("shares"))
             .where("shares > 1").checkpoint())
    if not large.isEmpty():
        rows = _dealt_out(rows, large, len(parts))
    return (rows.repartition("part", "key").sortWithinPartitions("part", "key", "probe")
            .mapInPandas(compared, "a long, b long").where("a != b"))


def _dealt_out(rows: DataFrame, large: DataFrame, parts: int) -> DataFrame:
    """The rows of large keys in shares by fingerprint, every two shares together as a part of their own,
    so that all pairs still meet but no task holds more than two shares."""
    shares = F.coalesce("shares", F.lit(1))
    own = F.pmod(F.xxhash64("fp"), shares)
    others = F.sequence(F.lit(0).cast("long"), shares - 1)
    two = F.transform(others, lambda other: F.least(own, other) * shares + F.greatest(own, other))
    return (rows.join(large, ["part", "key"], "left").withColumn("two", F.explode(two))
            .select((F.col("part") + parts * F.col("two")).alias("part"), "key", "probe", "fp"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id that can be reached over links of at most ``max_bits`` differing bits.

    Texts without words have fingerprint zero and are linked like any others. Rows without an id
    take part but never name a component that has ids. An empty table gives an empty result."""
    checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected_components(linked_fingerprints(distinct, max_bits).checkpoint())
    rooted = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    rooted = rooted.checkpoint()
    # Aggregated beforehand, so that the join can split a root with very many members.
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id")).checkpoint()
    members = rooted.join(smallest, "root").select("fp", "component_id").checkpoint()
    return marked.join(members, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The given rows, all columns as they are, with one row left of each group of near duplicates: that
    with the smallest id, null ids last. Rows are told apart by id and text together, so an id may
    stand on several texts or be missing; rows that repeat both stay or go together."""
    key = unused(docs, "text_key")
    keyed = docs.withColumn(key, F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)))
    groups = (near_duplicates(keyed, shingle_words, max_bits, key, text_col)
              .select(F.col("doc_id").alias("_gone_text"), F.col("component_id").alias("group")).distinct().checkpoint())
    rows = (keyed.select(F.col(id_col).alias("_gone_id"), F.col(key).alias("_gone_text")).distinct()
            .join(groups, "_gone_text").withColumn("row", F.struct(F.col("_gone_id").isNull().alias("last"), "_gone_id", "_gone_text")).checkpoint())
    # Aggregated beforehand, so that the join can split a group with very many members.
    first = rows.groupBy("group").agg(F.min("row").alias("first")).checkpoint()
    gone = rows.join(first, "group").where(F.col("row") != F.col("first")).select("_gone_id", "_gone_text")
    return keyed.join(gone, keyed[id_col].eqNullSafe(gone["_gone_id"]) & (keyed[key] == gone["_gone_text"]),
                      "left_anti").drop(key)
