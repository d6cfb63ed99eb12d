"""Fingerprints of texts that share passages. All texts are made up."""

import random

from pyspark.sql import functions as F

from parcelmart.llm import fingerprints as fp


def words(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghé") for _ in range(r.randint(2, 6))) for _ in range(n))


def names(text):
    return set(fp.phrases([text.encode()])[0].tolist())


def test_a_shared_passage_has_the_same_phrases_wherever_it_stands():
    passage = words(1, 200)
    inside = names(passage)
    for before in ("", "x", words(2, 3), words(3, 50)):
        shared = names(before + passage + words(4, 30)) & inside
        assert len(shared) > 0.9 * len(inside)
    assert len(names(words(5, 200)) & inside) < 0.2 * len(inside)


def test_texts_parsed_together_do_not_affect_one_another():
    texts = ["", None, "a", "aaaaaaaa", "ab" * 50, "=" * 5000, words(6, 500), words(7, 1), "\0", "中文" * 9]
    assert fp.fingerprints(texts) == [fp.fingerprints([t])[0] for t in texts]
    assert fp.fingerprints(texts)[:2] == ["", ""] and all(fp.fingerprints(texts)[2:])
    assert len(set(fp.fingerprints(texts))) == len(texts) - 1


def test_very_long_texts_are_parsed_in_parts():
    long = words(8, 2000) * 120
    assert len(long) > fp.PARSED
    assert len(fp.fingerprints([long])[0]) == 8 * fp.KEPT


def test_likeness_tells_edited_copies_from_other_texts(spark):
    rows = [(k, text, text[:len(text) * 3 // 4] + words(k + 500, 40)[:len(text) // 4], words(k + 900, 40))
            for k, text in enumerate(words(k, 40 + k) for k in range(60))] + [(60, None, "", "x"), (61, "x", "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edited string, other string")
    found = docs.select("doc_id", *[fp.likeness(fp.fingerprint("text"), fp.fingerprint(c)).alias(c) for c in ("text", "edited", "other")])
    for r in found.collect():
        assert r.text == 1.0
        assert r.edited > 0.4 and r.other < 0.2
    assert docs.limit(0).select(fp.fingerprint("text")).count() == 0
    assert docs.where(F.length(fp.fingerprint("text")) > 8 * fp.KEPT).count() == 0
