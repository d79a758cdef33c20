"""Spelling variants, ranked search and repeated passages against plain versions, on small invented texts."""

import math
import random
import re
from collections import Counter

import pytest

from txnrisk.llm.repeats import drop_repeats
from txnrisk.llm.search import search
from txnrisk.llm.spelling import near_words, spelling_variants

ODD = [None, "", " \t\n", "x"]


def near(a, b):
    """Whether one inserted, deleted or replaced letter makes ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_near_words_equal_all_pairs(spark):
    rng = random.Random(3)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(2, 8))) for _ in range(400)}
    got = near_words(spark.createDataFrame([(w, len(w)) for w in words], "word string, n long")).collect()
    assert sorted((r["word"], r["near"]) for r in got) == sorted((a, b) for a in words for b in words if near(a, b))
    assert all(r["near_n"] == len(r["near"]) for r in got)


def test_spelling_variants(spark):
    # words and their errors are made up for this test
    texts = ["Bonjour "] * 60 + ["bonjur "] * 11 + ["bonjurr! "] * 2 + ["planet, PLANET planes "] * 5 + ["seldom"] * 4 + ODD
    docs = spark.createDataFrame([(t, "extra") for t in texts], "text string, word string")
    got = {r["word"]: tuple(r)[1:] for r in spelling_variants(docs, least_count=2).collect()}
    assert got == {
        "bonjour": (None, "bonjour", 60, 1, None), "bonjur": ("bonjour", "bonjour", 11, 2, 60),
        "bonjurr": ("bonjur", "bonjour", 2, 1, 11), "planet": (None, "planet", 10, 1, None),
        "planes": (None, "planes", 5, 1, None), "seldom": (None, "seldom", 4, 0, None)}
    assert spelling_variants(docs.where("false")).count() == 0


def ranked(docs, item, wanted):
    terms = lambda text: re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    held = {i: Counter(terms(text)) for i, text in docs}
    held = {i: c for i, c in held.items() if c}
    count, total = len(held), sum(sum(c.values()) for c in held.values())
    df, scores = Counter(t for c in held.values() for t in c), Counter()
    for i, c in held.items():
        m = 75 + 25 * sum(c.values()) * count // total
        for t in terms(item):
            if c[t]:
                scores[i] += math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m))
    return sorted(((-s, i) for i, s in scores.items() if s > 0))[:wanted]


@pytest.mark.parametrize("wanted", [3, 20])
def test_search_equals_a_full_scan(spark, wanted):
    rng = random.Random(wanted)
    text = lambda n: " ".join(rng.choice(["The", "fox", "Fox,", "ü9", "a", "b-c", "river", "dog"]) + str(int(rng.paretovariate(1)) % 40) for _ in range(n))
    docs = [(i, t) for i, t in enumerate([text(rng.randrange(1, 60)) for _ in range(300)] + [text(30)] * 5 + ODD)]
    items = [(k, t) for k, t in enumerate([text(12) for _ in range(15)] + ["unheard-of", None, ""])]
    got = search(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), wanted).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r["item_id"], r["rank"])):
        found.setdefault(r["item_id"], []).append((-r["score"], r["doc_id"]))
    assert found == {k: best for k, t in items if (best := ranked(docs, t, wanted))}
    assert all(sorted(r["rank"] for r in got if r["item_id"] == k) == list(range(1, len(v) + 1)) for k, v in found.items())


def test_repeats_equal_all_windows(spark):
    rng = random.Random(8)
    passages = [[rng.choice("abcdefgh") for _ in range(rng.randrange(5, 30))] for _ in range(12)]
    texts = [" ".join(w for _ in range(rng.randrange(6)) for w in rng.choice(passages) + [rng.choice("xyz")] * rng.randrange(3)) for _ in range(120)]
    texts += ["a " * 50, "a\n" * 30, *ODD]
    length, seen, want = 7, set(), {}
    for i, text in enumerate(texts):
        words, gone = (text or "").split(), set()
        for at in range(len(words) - length + 1):
            window = tuple(words[at : at + length])
            gone |= set(range(at, at + length)) if window in seen else set()
            seen.add(window)
        want[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: tuple(r)[1:] for r in drop_repeats(docs, length, anchor=3).collect()} == want
    assert drop_repeats(docs.where("false")).count() == 0
    # rows without an id, and rows that share one, are documents of their own
    odd = spark.createDataFrame([(None, "a b c d e f g h"), (1, "a b c d e f g h"), (1, "a b c d e f g h")], "doc_id long, text string")
    assert sorted(r["n_removed"] for r in drop_repeats(odd, length, anchor=3).collect()) == [0, 8, 8]
