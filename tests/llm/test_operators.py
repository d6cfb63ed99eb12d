"""Corpus operators against brute-force versions on small tables with odd rows. All texts are made up."""

import hashlib
import os
import random
import re
import textwrap
from datetime import datetime
from math import comb

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from parcelmart.llm import (
    chat, decontamination, exact_dedup, licenses, pieces, quality, queries, revisits, sharding, simhash, token_counts,
)

SCHEMA = "doc_id long, text string, lang string, component_id string, name string"


def words(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefgh") for _ in range(r.randint(2, 6))) for _ in range(n))


def documents(spark, extra=()):
    long = words(1, 3000)
    texts = ["", None, " ", "one", "one\n", "one ", "a  b\tc", "a b c", long, long, long.replace(" ", "\n"), long + "x",
             words(2, 60), words(2, 60) + " end", words(3, 400), "Ünï ▁ 中文 😀 \0 <|endoftext|>", *extra]
    return spark.createDataFrame([(k, t, None, "clash", "clash") for k, t in enumerate(texts)], SCHEMA)


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


@pytest.mark.parametrize("route", [F.xxhash64, lambda block: F.length(block) % 3])
def test_equal_texts_share_one_name(spark, route):
    docs = documents(spark)
    found = exact_dedup.document_names(docs, block_bytes=16, route=route).collect()
    by_text, by_name = {}, {}
    texts = {r.doc_id: normal(r.text) for r in docs.collect()}
    for r in found:
        assert r.text_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
        by_text.setdefault(texts[r.doc_id], set()).add(r.doc_id)
        by_name.setdefault((r.depth, r.name), set()).add(r.doc_id)
    assert len(found) == len(texts)
    assert sorted(map(sorted, by_text.values())) == sorted(map(sorted, by_name.values()))


def test_exact_duplicates_with_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "a  b"), (None, "a b"), (3, "c"), (None, "d")], "doc_id long, text string")
    found = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert found == {(1, 1, 3, True), (2, 1, 3, False), (None, 1, 3, False), (3, 3, 1, True), (None, None, 1, True)}
    assert sorted(r.text for r in exact_dedup.drop_exact_duplicates(docs).collect()) == ["a b", "c", "d"]


def brute_fingerprint(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(w[k:k + 4]) for k in range(max(1, len(w) - 3))] if w else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def components(fps, max_bits):
    root = {i: i for i in fps}
    for _ in fps:
        for i in fps:
            for j in fps:
                if bin(fps[i] ^ fps[j]).count("1") <= max_bits:
                    root[i] = root[j] = min(root[i], root[j])
    return root


def test_near_duplicates_match_brute_force(spark):
    base = words(9, 200)
    docs = documents(spark, [base + f" tail{k}" for k in range(12)])
    fps = {r.doc_id: brute_fingerprint(r.text) for r in docs.collect()}
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    want = components(fps, 4)
    assert found == {i: (f"{fps[i]:016x}", want[i]) for i in fps}


@pytest.mark.parametrize("crowded, large", [(2_000, 20_000), (5, 20_000), (2_000, 4), (5, 4)])
def test_links_connect_all_close_fingerprints(spark, monkeypatch, crowded, large):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    monkeypatch.setattr(simhash, "LARGE", large)
    r = random.Random(4)
    centres = [r.getrandbits(64) for _ in range(6)]
    values = {c ^ sum(1 << r.randrange(64) for _ in range(r.randint(0, 5))) & (2**64 - 1) for c in centres for _ in range(12)}
    signed = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    table = spark.createDataFrame([(x,) for x in signed], "fp long").repartition(3)
    root = {x: x for x in signed}
    links = simhash.linked_fingerprints(table, 4).collect()
    for _ in signed:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    want = components(dict(zip(signed, np.array(signed).view(np.uint64).tolist())), 4)
    groups = lambda roots: sorted(sorted(x for x in roots if roots[x] == r) for r in set(roots.values()))
    assert groups(root) == groups(want)


def test_thresholds_cover_every_split_of_the_bits():
    blocks = [list(range(k * 8, k * 8 + 8)) for k in range(8)]
    flat = [np.array([1, 8, 28, 56, 70, 56, 28, 8, 1]) / 256] * 8
    for rows in (10, 10**6, 10**9):
        parts = simhash.choose_parts(blocks, flat, rows, 4)
        assert sum(t + 1 for _, t in parts) == 5
        # Filed once per part and, of each two neighbours, probed by one.
        assert sum(1 + sum(comb(len(bits), d) for d in range(1, t + 1)) / 2 for bits, t in parts) <= 30


def test_shards_are_contiguous_and_balanced(spark):
    docs = documents(spark, [words(k, 50) for k in range(200)])
    rows = sharding.byte_balanced_shards(docs, 5).orderBy("doc_id").collect()
    sizes = {k: sum(r["size"] for r in rows if r.shard == k) for k in range(5)}
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in rows)
    assert all([r.slot for r in rows if r.shard == k] == list(range(sum(r.shard == k for r in rows))) for k in range(5))


def test_every_whole_document_lies_in_its_shard(spark, tmp_path):
    docs = documents(spark, [words(k, 50) for k in range(200)] + ["twice"] * 40)
    rows = sharding.byte_balanced_shards(docs, 4, folder=f"{tmp_path}/shards").collect()
    stored = [(k, r) for k in range(4) for r in spark.read.parquet(f"{tmp_path}/shards/shard={k}").collect()]
    assert sorted((r.doc_id, r.text or "", r.name) for _, r in stored) == sorted((r.doc_id, r.text or "", r.name) for r in docs.collect())
    assert sorted((k, r.slot, r.doc_id) for k, r in stored) == sorted((r.shard, r.slot, r.doc_id) for r in rows)
    assert sharding.byte_balanced_shards(docs.limit(0), 4).count() == 0


def test_token_counts_match_the_tokenizer(spark, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    library, docs = Tokenizer.from_file(path), documents(spark, ["  x 's\n\n a\t\t1²", "՘ new"])
    want = {r.doc_id: len(library.encode(r.text or "", add_special_tokens=False).ids) for r in docs.collect()}
    assert {r.doc_id: r.n_tokens for r in token_counts.token_counts(docs, path).collect()} == want


def test_encoding_workers_handle_few_texts_at_once_and_keep_none(tokenizers):
    model = pieces.read_model(os.path.join(tokenizers, "piece_bpe_32k.model"))
    texts = [None, ""] * 200 + [f"text number{k}" for k in range(600)]
    given = pa.RecordBatch.from_pydict({"id": range(1000), "given": texts})
    encoded = list(pieces._with_pieces(iter([given]), model, "pieces"))
    assert not pieces._codec(model)._chunks
    whole = pa.Table.from_batches(encoded).drop(["restored"]).combine_chunks().to_batches()
    decoded = list(pieces._with_texts(iter(whole), model, "text"))
    assert [t for b in decoded for t in b.column("text").to_pylist()] == [t or "" for t in texts]
    assert max(b.num_rows for b in encoded + decoded) <= 200


def test_pieces_match_the_library_and_decode_back(spark, tokenizers):
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    library, docs = SentencePieceProcessor(model_file=path), documents(spark, [" " * 20 + "x", "=" * 70])
    encoded = pieces.encode(docs, path)
    for r in pieces.decode(encoded, path).collect():
        assert r.pieces == library.encode(r.text or "")
        assert r.decoded == (r.text or "").replace("▁", " ")
        assert r.restored == ("▁" not in (r.text or ""))
        assert r.name == "clash"


def test_encoded_documents_are_decoded_again(spark, tokenizers, tmp_path):
    documents(spark, ["two  words", "a▁b"]).write.parquet(f"{tmp_path}/documents.parquet")
    texts = {r.doc_id: (r.text or "").replace("▁", " ") for r in spark.read.parquet(f"{tmp_path}/documents.parquet").collect()}
    found = {r.doc_id: (r.decoded_chars, r.decoded_sha256) for r in queries.encoded_documents(spark, str(tmp_path)).collect()}
    assert found == {k: (len(t), hashlib.sha256(t.encode()).hexdigest()) for k, t in texts.items()}


def test_long_unbroken_texts_match_the_library(spark, tokenizers):
    r = random.Random(8)
    texts = ["".join(r.choice("abcdefgh(){};=.") for _ in range(60_000)), "".join(chr(r.randrange(0x4E00, 0x5200)) for _ in range(5_000)),
             "ab" * 3000 + "é" * 70 + "=x" * 900 + "😀\0" * 60]
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    library, docs = SentencePieceProcessor(model_file=path), spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.pieces for r in pieces.encode(docs, path).collect()} == {k: library.encode(t) for k, t in enumerate(texts)}


def test_quality_scores_separate_held_out_texts(spark):
    rows = [(k, words(k, 40) + (" !!" * 10 if k % 3 == 0 else ""), int(k % 3 != 0)) for k in range(300)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 200] + [(5, None)], "doc_id long, label int")
    score = quality.scorer(spark, quality.train(docs, labels))
    found = {r.doc_id: r.s for r in docs.select("doc_id", score("text").alias("s")).collect()}
    assert all((found[k] > 0.5) == bool(y) for k, _, y in rows if k >= 200)
    untrained = quality.scorer(spark, quality.train(docs, labels.limit(0)))
    assert {r.s for r in documents(spark).select(untrained("text").alias("s")).collect()} == {0.5}


def test_copied_and_edited_items_are_found(spark):
    item = words(50, 30).split()
    edited = item.copy()
    edited[6], edited[19] = "zz", "yy"
    del edited[12]
    half = item[:15]
    texts = [words(51, 90), f"{words(52, 70)}, {' '.join(item).upper()}! {words(53, 40)}", f"{words(54, 33)} {' '.join(edited)}", " ".join(half), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item)), (8, "two words"), (9, None), (10, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): round(r.similarity, 2) for r in decontamination.contaminated(docs, bench).collect()}
    assert found == {(1, 7): 1.0, (2, 7): 0.9}
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(docs, bench).collect()) == [0, 3, 4, 5]


def test_copies_edited_near_their_ends_or_with_added_words_are_found(spark):
    item = words(60, 15).split()
    ends, added, less = item.copy(), item.copy(), item.copy()
    ends[1], ends[-2] = "zz", "yy"
    # Words are changed and added so that only one triple of the item is left.
    added[4], added[8] = "zz", "yy"
    for at in (13, 11, 2):
        added.insert(at, "xx")
    less[1], less[7], less[-2], less[4] = "zz", "yy", "xx", "vv"
    docs = spark.createDataFrame([(k, f"{words(61, 40)} {' '.join(t)} {words(62, 40)}") for k, t in enumerate((ends, added, less))], "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: (round(r.similarity, 2), r.last_word) for r in decontamination.contaminated(docs, bench).collect()}
    assert found == {0: (0.87, 54), 1: (0.87, 57)}


def brute_similarity(item, text):
    """Share of the item's words that agree in the best alignment with any part of the text."""
    row = [(0, 0)] * (len(text) + 1)
    for word in item:
        new = [(row[0][0] - 1, row[0][1])]
        for k, other in enumerate(text):
            right = (row[k][0] + 5, row[k][1] + 1) if word == other else (row[k][0] - 1, row[k][1])
            new.append(max(right, (row[k + 1][0] - 1, row[k + 1][1]), (new[-1][0] - 1, new[-1][1])))
        row = new
    return max(row)[1] / len(item)


@pytest.mark.parametrize("rare", [0, 1e-3, 1])
def test_edited_copies_match_brute_force(spark, rare):
    # Made-up texts of few different words, so that common triples occur by chance too.
    r = random.Random(12)
    known = words(80, 150).split()
    items = [r.choices(known, k=r.randint(15, 40)) for _ in range(12)]
    texts = []
    for k in range(90):
        copy = items[k % 12].copy()
        for at in r.sample(range(len(copy)), int(len(copy) * (k % 4) / 10)):
            copy[at] = f"changed{k}"
        for _ in range(len(copy) // 2 if k % 5 == 0 else 0):
            copy.insert(r.randrange(len(copy)), r.choice(known))
        texts.append(r.choices(known, k=30) + copy + r.choices(known, k=30))
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)], "item_id long, text string")
    found = {(f.doc_id, f.item_id) for f in decontamination.contaminated(docs, bench, rare=rare).collect()}
    assert found == {(d, i) for d, t in enumerate(texts) for i, item in enumerate(items) if brute_similarity(item, t) >= 0.8 - 1e-9}
    assert len(found) > 60


def test_columns_named_like_helpers_are_kept(spark, tokenizers):
    names = ["text_key", "given_text", "given_pieces", "_text_key", "_text", "_pieces", "_gone_id", "_gone_text", "_leak"]
    docs = documents(spark).select("doc_id", "text", *[F.lit(n).alias(n) for n in names])
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    bench = spark.createDataFrame([(1, words(99, 20))], "item_id long, text string")
    for found in (exact_dedup.drop_exact_duplicates(docs), simhash.drop_near_duplicates(docs), decontamination.drop_contaminated(docs, bench),
                  pieces.decode(pieces.encode(docs, path), path)):
        assert set(docs.columns) <= set(found.columns)
        assert all(r[n] == n for r in found.collect() for n in names)


def test_licences_follow_their_rules_in_order(spark):
    bsd = [licenses.SENTENCES[x] for x in ("BsdGrant", "BsdSource", "BsdBinary", "BsdNoEndorsing")]
    texts = ["no such thing", None, "", "Foo bar\nReleased under the MIT License.\nmore", ".\n".join(bsd) + ".", ".\n".join(bsd[:3]) + ".",
             "# SPDX-License-Identifier: Apache-2.0", " * " + licenses.SENTENCES["Gpl3OrLater"].replace("terms of", "terms\n * of") + ".", bsd[1] + "."]
    found = licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.licenses for r in found] == [[], [], [], ["MIT"], ["BSD-3-Clause"], ["BSD-2-Clause"], ["Apache-2.0"], ["GPL-3.0-or-later"], []]
    assert found[-1].unexplained == ["BsdSource"]
    assert all(re.search(licenses.HINT, s) for s in licenses.SENTENCES.values())


def test_wrapped_licences_are_found_after_copyright_lines(spark):
    # Made-up headers: a copyright line without a full stop, then the licence in lines of 60 characters.
    grant = textwrap.wrap(". ".join(licenses.SENTENCES[x] for x in ("MitGrant", "MitKeepNotice", "MitAsIs")) + ".", 60)
    lines = ["Copyright (c) 2020 J. Doe", "", *grant]
    texts = ["/*\n" + "\n".join(f" * {x}".rstrip() for x in lines) + "\n */\nint x;", "\n".join(f"# {x}".rstrip() for x in lines),
             "\n".join([lines[0], *grant]), "\r\n".join(f"REM {x}" for x in lines), "\n".join(["#!/bin/sh", *(f"# {x}" for x in grant)]),
             "Copyright 2020 Jane Doe\nLicensed under the\nMIT License\nint x;", "It is not released under the\nMIT License"]
    found = licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.licenses for r in found] == [["MIT"]] * 6 + [[]]
    assert all(r.sentences == ["MitGrant", "MitKeepNotice", "MitAsIs"] for r in found[:5])


def test_filters_tell_rows_with_missing_or_repeated_ids_apart(spark):
    a, b, c, item = words(70, 600), words(71, 600), words(72, 600), words(73, 20)
    rows = [(1, a), (5, a + " x"), (5, b), (6, b + " x"), (None, a + " y"), (None, c), (None, c + " x")]
    left = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text[:600]) for r in left) == sorted([(0, c[:600]), (1, a[:600]), (5, b[:600])])
    docs = spark.createDataFrame([(5, a), (5, f"{b} {item}"), (None, f"{c} {item}"), (None, c)], "doc_id long, text string")
    clean = decontamination.drop_contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in clean) == sorted([(5, a), (0, c)])


def test_common_licences_tags_and_own_sentences_are_known(spark):
    gnu = ("This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU {} Public License as published by\n"
           "the Free Software Foundation; either version {} of the License, or\n(at your option) any later version.")
    want = {"This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": ["MPL-2.0"],
            gnu.format("General", 2): ["GPL-2.0-or-later"], gnu.format("Lesser General", 2.1): ["LGPL-2.1-or-later"], gnu.format("Affero General", 3): ["AGPL-3.0-or-later"],
            "This is free and unencumbered software released into the public domain.": ["Unlicense"], "CC0 1.0 Universal": ["CC0-1.0"], "Licensed under CC BY-SA 4.0.": ["CC-BY-SA-4.0"],
            "// SPDX-License-Identifier: BSD-3-Clause\nint x;": ["BSD-3-Clause"], "/* SPDX-License-Identifier: ISC */": ["ISC"], "# SPDX-License-Identifier: GPL-2.0": ["GPL-2.0-only"],
            "# SPDX-License-Identifier: GPL-2.0+": ["GPL-2.0-or-later"], "# SPDX-License-Identifier: (MIT OR Apache-2.0)": ["Apache-2.0", "MIT"], "Free for the crew.": ["Crew"]}
    docs = spark.createDataFrame(list(enumerate(want)), "doc_id long, text string")
    found = licenses.scan(docs, sentences=licenses.SENTENCES | {"Crew": "Free for the crew"}, rules=[("Crew", ["Crew"]), *licenses.RULES]).orderBy("doc_id").collect()
    assert [r.licenses for r in found] == list(want.values())
    assert licenses.scan(docs).where("size(licenses) > 0").count() == len(want) - 1


def test_every_speaker_becomes_the_assistant_once(spark):
    said = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|end|>"), (1, 2, "bob", "Yo"), (1, 2, "bob", "Yo"), (1, 3, None, "?"), (1, 70, "ann", None), (2, 0, "system", "x")]
    table = spark.createDataFrame(said, "conv_id long, turn long, speaker string, text string")
    rows = chat.rotate_perspectives(table).collect()
    assert {(r.conv_id, r.perspective, r.part) for r in rows} == {(1, p, 0) for p in ("ann", "bob")}
    ann = next(r for r in rows if r.perspective == "ann")
    assert ann.text == "<|system|>Be kind.<|end|><|assistant|>Hi < |end|><|end|><|user:bob|>Yo<|end|><|user|>?<|end|><|assistant|><|end|>"
    assert [ann.text[s.start:s.end] for s in ann.trained] == ["Hi < |end|><|end|>", "<|end|>"]
    cut = chat.rotate_perspectives(table, turns_per_part=64).collect()
    assert {(r.perspective, r.part) for r in cut} == {(p, k) for p in ("ann", "bob") for k in (0, 1)}
    assert "".join(r.text for r in sorted(cut, key=lambda r: r.part) if r.perspective == "ann") == ann.text
    assert chat.rotate_perspectives(table.limit(0)).count() == 0


def test_messages_without_a_turn_number_come_in_bounded_sets(spark):
    # Made-up messages: 1,000 different ones and one that was sent 5,000 times, none with a number.
    said = spark.range(6000).selectExpr("1L conv_id", "cast(null as long) turn", "if(id % 2 = 0, 'ann', 'bob') speaker", "if(id < 1000, string(id), 'ping') text")
    rows = [r for r in chat.rotate_perspectives(said).collect() if r.perspective == "ann"]
    assert all(r.part < 0 for r in rows) and sum(r.turns for r in rows) == 6000
    sizes = [r.text.count("<|end|>") for r in rows]
    assert sum(sizes) == 1002 and max(sizes) <= 2 * chat.LOOSE


@pytest.mark.parametrize("holder", ["Example Org", "Example Data, Inc.", "the University of\n * Nowhere"])
def test_the_copyright_holder_may_be_named(spark, holder):
    # Made-up holders.
    text = ".\n".join(licenses.SENTENCES[x] for x in ("BsdGrant", "BsdSource", "BsdBinary", "BsdNoEndorsing")).replace("the copyright holder", holder)
    found = licenses.scan(spark.createDataFrame([(1, text + ".")], "doc_id long, text string")).first()
    assert found.licenses == ["BSD-3-Clause"] and found.unexplained == []


def test_revisits_take_the_latest_earlier_response(spark):
    r = random.Random(3)
    rows = []
    for k in range(400):
        kind, tag = r.choice(["response", "revisit"]), r.choice(["a", "b"])
        rows.append((k, r.choice(["http://www.x.example/p/", "https://X.example/p#top", "http://y.example/?utm_a=1"]), datetime(2024, 1, 1 + r.randrange(28), r.randrange(24)), kind,
                     {"ETag": tag, "Date": str(k), "Content-Type": kind}, f"body{k}" if kind == "response" else None))
    rows.append((400, None, None, "revisit", None, None))
    table = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, kind string, headers map<string,string>, body string")
    page = lambda u: "y" if u and "y.ex" in u else "x"
    for f in revisits.resolve_revisits(table.repartition(5)).collect():
        me = rows[f.record_id]
        before = [x for x in rows if x[3] == "response" and me[2] and x[2] < me[2] and page(x[1]) == page(me[1])]
        source = max(before, key=lambda x: (x[2], x[0]), default=None)
        assert f.source_id == (source and source[0])
        if source and source[4]["ETag"] == me[4]["ETag"]:
            assert (f.outcome, f.body, f.headers) == ("resolved", source[5], {"etag": me[4]["ETag"], "date": me[4]["Date"], "content-type": "response"})
        else:
            assert (f.outcome, f.body) == ("changed" if source else "missing", None)


def test_empty_tables_give_empty_results(spark, tokenizers):
    docs = documents(spark).limit(0)
    none = spark.createDataFrame([], "item_id long, text string")
    for found in (exact_dedup.exact_duplicates(docs), simhash.near_duplicates(docs), sharding.byte_balanced_shards(docs, 3), licenses.scan(docs),
                  decontamination.contaminated(docs, none), pieces.encode(docs, os.path.join(tokenizers, "piece_bpe_32k.model")),
                  token_counts.token_counts(docs, os.path.join(tokenizers, "byte_bpe_50k.json"))):
        assert found.count() == 0
    assert decontamination.contaminated(documents(spark), none).count() == 0
    records = spark.createDataFrame([], "record_id long, url string, captured_at timestamp, kind string, headers map<string,string>, body string")
    assert revisits.resolve_revisits(records).count() == 0
    labels = spark.createDataFrame([(1, 1)], "doc_id long, label int")
    assert docs.select(quality.scorer(spark, quality.train(docs, labels))("text")).count() == 0


def test_pipeline_keeps_the_columns_and_the_good_distinct_texts(spark, tmp_path):
    good = [words(k, 80) for k in range(40)]
    texts = [*good, good[0], good[1] + " x", f"{good[2]} {words(99, 20)}", None, "", *["!! ## " * 20 + words(k, 5) for k in range(30)]]
    docs = spark.createDataFrame([(k, t, None, None, None) for k, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, int(k < 45), 0) for k in range(len(texts)) if k not in (43, 44)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, words(99, 20))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    at = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        at = stage(spark, at, str(tmp_path))
        assert at.columns == docs.columns
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(range(40)) <= kept and not kept & {40, 42, *range(45, 75)}
