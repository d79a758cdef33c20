"""Mixing overlapping sources to target weights as a minimum-cost flow of words."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from txnrisk.llm.cuts import find_cuts, hash_key
from txnrisk.llm.frames import spare_name
from txnrisk.session import materialize


def count_words(text: str = "text") -> Column:
    """Words of a text, divided by white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], weights: Sequence[float], volume: float, repeats: int) -> dict[str | None, float]:
    """Words wanted of each source.

    Sources in code point order (null last) take the weights in turn and share ``volume`` times all
    words. None gets more than ``repeats`` times its size; what is over goes to the others by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets: dict[str | None, float] = {}
    left = min(volume, repeats) * sum(sizes.values())
    while len(targets) < len(names):
        open_ = [s for s in names if s not in targets]
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = [s for s in open_ if share[s] >= repeats * sizes[s]]
        targets |= {s: float(repeats * sizes[s]) for s in full} if full else share
        left -= sum(repeats * sizes[s] for s in full)
    return targets


def route_words(supply: dict[int, int], members: dict[int, list], quotas: dict[str | None, int], repeats: int) -> dict[int, int]:
    """Words to take of each membership pattern so that the sources' quotas fill at least cost.

    A flow network: each pattern can be read ``repeats`` times, and reading its words for the k-th time
    costs k * k; the words go to one of the pattern's sources, up to the source's quota. Cheapest paths
    are filled one after another, so no word repeats while fresh words could fill the same quotas.
    """
    start, end = "start", "end"
    room: dict[tuple, int] = {}
    cost: dict[tuple, int] = {}
    next_to: dict[object, list] = {}

    def arc(a, b, capacity: int, price: int) -> None:
        room[a, b], room[b, a], cost[a, b], cost[b, a] = capacity, 0, price, -price
        next_to.setdefault(a, []).append(b)
        next_to.setdefault(b, []).append(a)

    for p, words in supply.items():
        for k in range(1, repeats + 1):
            arc(start, ("read", p, k), words, k * k)
            arc(("read", p, k), ("pattern", p), words, 0)
        for s in members[p]:
            arc(("pattern", p), ("source", s), repeats * words, 0)
    for s, words in quotas.items():
        arc(("source", s), end, words, 0)
    while True:
        best, came, queue = {start: 0}, {}, [start]
        for a in queue:  # labels are corrected until none improves; a node may come up again
            for b in next_to.get(a, []):
                if room[a, b] > 0 and best[a] + cost[a, b] < best.get(b, float("inf")):
                    best[b], came[b] = best[a] + cost[a, b], a
                    queue.append(b)
        if end not in best:
            break
        path, b = [], end
        while b != start:
            path.append((came[b], b))
            b = came[b]
        flow = min(room[x] for x in path)
        for a, b in path:
            room[a, b] -= flow
            room[b, a] += flow
    return {p: sum(room[("read", p, k), start] for k in range(1, repeats + 1)) for p in supply}


@dataclass
class Mix:
    """A planned mix: the documents with ``size`` (words) and ``copies``, and each source's size and target in words."""

    documents: DataFrame
    sizes: dict[str | None, int]
    targets: dict[str | None, float]


def plan_mix(docs: DataFrame, sources: Column, weights: Sequence[float] = (3, 1, 2), volume: float = 1.5, repeats: int = 2, seed: int = 7, top_ups: int = 4) -> Mix:
    """How often a mix of the sources takes each document.

    ``sources`` is an array column: the sources that a document belongs to, one or several. Documents with
    the same membership pattern are interchangeable, and the flow gives each pattern its words. Whole rounds
    take every document of a pattern. What is left goes to the documents that come first by a seeded hash, and
    up to ``top_ups`` further cuts among later, smaller documents fill the gap that whole documents leave.

    Repeated rows are taken or left together. Null and empty texts have no words; they stay once or with their
    pattern's whole rounds. No rows give an empty mix. Input columns named like an added one are replaced.
    """
    spark, kept = docs.sparkSession, docs.drop("size", "copies")
    members = F.array_sort(F.array_distinct(F.coalesce(sources, F.array(F.lit(None).cast("string")))))
    keyed = kept.withColumns({"size": count_words(), "_members": members, "_key": hash_key(F.lit(seed), *kept.columns)})
    keyed = keyed.withColumn("_group", F.to_json(F.struct("_members")))
    slim = materialize(keyed.select(F.col("_group").alias("group"), F.col("_members").alias("members"), F.col("_key").alias("key"), F.col("size").alias("weight")))
    patterns = slim.groupBy("group").agg(F.first("members").alias("members"), F.sum("weight").alias("words")).collect()
    words = {r["group"]: r["words"] for r in patterns}
    sizes: dict[str | None, int] = {}
    for r in patterns:
        for s in r["members"]:
            sizes[s] = sizes.get(s, 0) + r["words"]
    targets = source_targets(sizes, weights, volume, repeats)
    taken = route_words(words, {r["group"]: r["members"] for r in patterns}, {s: round(t) for s, t in targets.items()}, repeats)

    rounds = {g: taken[g] // n if n else 1 for g, n in words.items()}
    left = {g: taken[g] - rounds[g] * n for g, n in words.items()}
    low = dict.fromkeys(words, "")
    once_more = []  # (group, from key, below key, largest size): the documents that are taken once more
    for turn in range(top_ups + 1):
        want = {g: [n] for g, n in left.items() if n > 0}
        if not want:
            break
        last = turn == top_ups  # now a document may also be taken if that overshoots by less than is missing
        most = {g: 2 * left[g] - 1 if last else left[g] if turn else words[g] for g in want}
        limits = spark.createDataFrame([(g, low[g], most[g]) for g in want], "group string, low string, most long")
        rows = slim.join(F.broadcast(limits), "group").where("key >= low and weight > 0 and weight <= most")
        for g, [(cut, below)] in find_cuts(rows, want, nearest=last, step=2).items():
            once_more.append((g, low[g], cut, most[g]))
            low[g], left[g] = max(low[g], cut), left[g] - below

    # both tables have a few rows for each pattern
    base = F.broadcast(spark.createDataFrame(list(rounds.items()), "_group string, _rounds long"))
    ranges = F.broadcast(spark.createDataFrame(once_more, "_g string, _low string, _cut string, _most long"))
    hit = (F.col("_group") == F.col("_g")) & (F.col("_key") >= F.col("_low")) & (F.col("_key") < F.col("_cut")) & (F.col("size") <= F.col("_most"))
    copies = F.col("_rounds") + F.col("_g").isNotNull().cast("long")
    return Mix(keyed.join(base, "_group").join(ranges, hit, "left").select(*kept.columns, "size", copies.alias("copies")), sizes, targets)


def mix(docs: DataFrame, sources: Column, **options) -> DataFrame:
    """The mixed documents: every row of ``docs`` as often as ``plan_mix`` takes it, with the same columns."""
    own = {c: spare_name(docs, f"_{c}") for c in docs.columns if c.lower() in ("size", "copies")}
    planned = plan_mix(docs.withColumnsRenamed(own), sources, **options).documents.where("copies > 0")
    copied = planned.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("size", "copies")
    return copied.withColumnsRenamed({new: old for old, new in own.items()}).select(*docs.columns)
