"""Sharding, mixing, near duplicates and benchmark passages, against exact small computations."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnrisk.operators.components import connected_components
from txnrisk.llm.decontamination import MASKS, benchmark_overlaps, drop_contaminated, overlap
from txnrisk.llm.mixing import mix, plan_mix, route_words, source_targets
from txnrisk.llm.sharding import shard_by_bytes
from txnrisk.llm.simhash import code_index, drop_near_duplicates, fingerprint, golay_keys, linked_prints, near_duplicates

DOCS = "doc_id long, text string, lang string, source string, size string, shard string"


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: nulls, empty, one very long, a third equal, repeated rows, and columns named like results."""
    rng = random.Random(3)
    rows = [(i, words(rng, rng.randint(1, 60)), "en", f"s{i % 4}", "x", None) for i in range(120)]
    rows += [(200 + i, "one and the same text here", None, "s0", "x", "y") for i in range(70)]
    rows += [(300, None, None, None, None, None), (301, "", "en", "s1", None, None), (302, words(rng, 3_000), "en", None, None, None)]
    return spark.createDataFrame(rows + rows[:5], DOCS).repartition(5).persist()


def test_shards_hold_every_row_in_near_equal_bytes(docs):
    rest = docs.where("doc_id != 302")
    rows = shard_by_bytes(rest, shards=4, rows_per_task=20).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(r["doc_id"] for r in rest.collect())
    sums = [sum(r["size"] for r in rows if r["shard"] == k) for k in range(4)]
    assert sum(sums) == sum(len((r["text"] or "").encode()) + 1 for r in rows)
    assert max(sums) - min(sums) <= 2 * max(r["size"] for r in rows)
    for k in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard"] == k)
        assert slots == list(range(len(slots)))
    again = shard_by_bytes(rest.repartition(3), shards=4, rows_per_task=20).collect()
    assert {(r["doc_id"], r["shard"], r["slot"]) for r in again} == {(r["doc_id"], r["shard"], r["slot"]) for r in rows}


def test_equal_texts_stay_in_one_shard(spark):
    # each group is larger than the tolerance of a splitter, and small enough to stay whole
    rows = [(5 * i + k, f"text number {i:04d}") for i in range(1_000) for k in range(5)]
    dealt = shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert dealt.groupBy("text").agg(F.count_distinct("shard").alias("n")).where("n > 1").count() == 0
    sums = [r["sum(size)"] for r in dealt.groupBy("shard").sum("size").collect()]
    assert len(sums) == 8 and max(sums) <= 1.02 * min(sums)


def test_nothing_to_shard_or_mix(docs):
    assert shard_by_bytes(docs.where("false")).count() == 0
    assert mix(docs.where("false"), F.array("source")).count() == 0


def test_targets_stop_at_twice_the_size():
    targets = source_targets({"a": 10, "b": 100, None: 100, "c": 40}, (3, 1, 2), 1.5, 2)
    assert targets["a"] == 20 and sum(targets.values()) == pytest.approx(375)
    assert targets["c"] == 80 and targets[None] == 200 and targets["b"] == pytest.approx(75)


def test_flow_reads_fresh_words_before_repeating():
    # a shared pattern serves both sources; source b has no other words
    taken = route_words({0: 100, 1: 50}, {0: ["a"], 1: ["a", "b"]}, {"a": 110, "b": 40}, 2)
    assert taken == {0: 100, 1: 50}


def test_mix_meets_targets_with_whole_documents(docs):
    plan = plan_mix(docs, F.array("source"))
    taken: dict = {}
    largest: dict = {}
    for r in plan.documents.collect():
        largest[r["source"]] = max(largest.get(r["source"], 0), r["size"])
        assert 0 <= r["copies"] <= 2 and r["size"] == len((r["text"] or "").split())
        taken[r["source"]] = taken.get(r["source"], 0) + r["size"] * r["copies"]
    for s, target in plan.targets.items():
        assert abs(taken[s] - target) <= (largest[s] / 2 if s is None else 0.05 * target), s
    assert mix(docs, F.array("source")).columns == docs.columns


def test_golay_code_is_perfect_and_keys_miss_no_pair():
    index = code_index(np.arange(1 << 23))
    assert (np.bincount(index, minlength=1 << 12) == 2048).all()
    rng = np.random.default_rng(5)
    a = rng.integers(0, 2**64, 3_000, dtype=np.uint64)
    flips = [sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 4), replace=False)) for _ in a]
    b = a ^ np.array(flips, dtype=np.uint64)
    (ka, kept_a), (sa, sought_a) = golay_keys(a)
    (kb, kept_b), (sb, sought_b) = golay_keys(b)
    met = {r for r, _ in set(zip(ka, kept_a)) & set(zip(sb, sought_b))} | {r for r, _ in set(zip(kb, kept_b)) & set(zip(sa, sought_a))}
    assert len(met) == len(a)


def test_near_duplicates_equal_all_pairs(spark, docs):
    rng = random.Random(8)
    long = [words(rng, 400) for _ in range(6)]
    rows = [(1000 + 50 * i + j, " ".join(w if rng.random() > 0.004 * j else "zz" for w in t.split())) for i, t in enumerate(long) for j in range(12)]
    both = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    prints = {}
    for r in both.collect():
        prints.setdefault(r["doc_id"], fingerprint(r["text"]))
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[a] < group[b] and (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[b], changed = group[a], True
    got = near_duplicates(both)
    assert {r["doc_id"]: r["component_id"] for r in got.collect()} == group
    assert got.count() == both.count()
    kept = drop_near_duplicates(docs).collect()
    assert len({r["doc_id"] for r in kept}) == len(kept)
    assert {r["doc_id"] for r in kept} == {g for i, g in group.items() if i < 1000}


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(40)] + [(500, i) for i in range(501, 560)] + [(7, 7)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 500 for i in range(500, 560)}


def test_benchmark_passages_survive_replaced_words(spark, docs):
    rng = random.Random(4)
    item, other = words(rng, 30).split(), words(rng, 20)
    changed = [w if i % 9 != 4 else "changed" for i, w in enumerate(item)]
    texts = [
        (1, f"{words(rng, 50)} {' '.join(item)} {words(rng, 9)}"), (2, f"{words(rng, 3)} {' '.join(changed)}."),
        (3, f"{words(rng, 40)} {' '.join(item[:9])} {words(rng, 20)}"), (4, "so so " * 3_000), (5, None), (6, ""), (7, other.upper()),
    ]
    benchmark = spark.createDataFrame([(10, " ".join(item)), (11, " ".join(item)), (12, None), (13, other), (14, "so so so")], "item_id long, text string")
    leaky = spark.createDataFrame(texts, "doc_id long, text string")
    got = {(r["doc_id"], r["item_id"]): (r["n_words"], r["n_equal"]) for r in benchmark_overlaps(leaky, benchmark).collect()}
    assert set(got) == {(1, 10), (2, 10), (7, 13)}
    assert got[1, 10] == (30, 30) and got[7, 13] == (20, 20) and got[2, 10][1] >= 24
    assert sorted(r["doc_id"] for r in drop_contaminated(leaky, benchmark).collect()) == [3, 4, 5, 6]
    assert drop_contaminated(docs, benchmark).count() == docs.count()
    assert benchmark_overlaps(leaky, benchmark.where("false")).count() == 0


def test_a_mask_fits_between_all_replaced_words():
    # a longer passage holds one of these lengths with at most a fifth replaced
    for n in range(12, 24):
        for replaced in combinations(range(n), n // 5):
            kept = "".join("0" if i in replaced else "1" for i in range(n))
            fits = (int(kept[i : i + len(m)], 2) & int(m, 2) == int(m, 2) for m in MASKS for i in range(n - len(m) + 1))
            assert any(fits), kept


def test_longest_run_equals_all_runs():
    rng = np.random.default_rng(1)
    a = rng.integers(1, 9, (300, 30))
    b = np.where(rng.random(a.shape) < 0.75, a, 9)
    b[:100, 22:] = 0
    for i, got in enumerate(zip(*overlap(a, b, 12, 0.8))):
        runs = [(e - s, int((a[i, s:e] == b[i, s:e]).sum())) for s in range(30) for e in range(s + 12, 31) if b[i, s:e].all()]
        assert got == max(((n, equal) for n, equal in runs if 5 * equal >= 4 * n), default=(0, 0))


def test_short_passages_with_a_fifth_of_the_words_replaced(spark):
    rng = random.Random(12)
    items = [words(rng, n).split() for n in [15] * 60 + [20] * 60]
    # made-up copies; every other one has each fifth word replaced
    spots = [set(rng.sample(range(len(w)), len(w) // 5)) if i % 2 else set(range(4, len(w), 5)) for i, w in enumerate(items)]
    copies = [" ".join("changed" if j in spots[i] else x for j, x in enumerate(w)) for i, w in enumerate(items)]
    docs = spark.createDataFrame([(i, f"{words(rng, 30)} {c} {words(rng, 30)}") for i, c in enumerate(copies)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in benchmark_overlaps(docs, benchmark).collect()} == {(i, i) for i in range(len(items))}


def test_a_passage_after_an_earlier_place_of_its_seeds(spark):
    rng = random.Random(13)
    item = words(rng, 15).split()
    # each seed of the item stands first where the words that its mask ignores differ
    parts = [" ".join(w if counts == "1" else "other" for w, counts in zip(item[i:], m)) for m in MASKS for i in range(16 - len(m))]
    text = f" {words(rng, 50)} ".join([*parts, " ".join(item)])
    docs, benchmark = spark.createDataFrame([(1, text)], "doc_id long, text string"), spark.createDataFrame([(2, " ".join(item))], "item_id long, text string")
    assert [(r["n_words"], r["n_equal"]) for r in benchmark_overlaps(docs, benchmark).collect()] == [(15, 15)]


def test_null_and_repeated_ids_lose_no_text(spark):
    rng = random.Random(14)
    texts = [words(rng, 60) for _ in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (3, texts[3]), (None, texts[3]), (8, texts[4]), (8, texts[4]), (8, texts[5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    want = {(None, texts[0]), (None, texts[1]), (7, texts[2]), (3, texts[3]), (8, texts[4]), (8, texts[5])}
    kept = drop_near_duplicates(docs)
    assert kept.count() == len(want) and {tuple(r) for r in kept.collect()} == want
    benchmark = spark.createDataFrame([(1, texts[0]), (2, texts[2])], "item_id long, text string")
    assert {tuple(r) for r in drop_contaminated(kept, benchmark).collect()} == want - {(None, texts[0]), (7, texts[2])}


def test_near_duplicates_send_no_table_through_the_driver(spark, docs):
    found = near_duplicates(docs)
    plans = [found, linked_prints(found.select("print").distinct())]
    assert not any("Broadcast" in p._jdf.queryExecution().executedPlan().toString() for p in plans)


def test_dropping_near_duplicates_sends_no_table_through_the_driver(spark, docs):
    assert "Broadcast" not in drop_near_duplicates(docs)._jdf.queryExecution().executedPlan().toString()
