"""Ranked lexical search: the documents that match each item of a query set best, by a saturating term weight.

The documents of a task form a grid, with a row for each term that is sought and a column for each document; a cell
holds how much the term counts in the document. The grid is kept as a K2-treap: it is halved both ways again and again,
parts without any entry are left out, and each part that stays keeps its largest entry. An item is searched along the
rows of its terms at once. The sum of their largest entries bounds the score of any document in a range of columns, so
the most promising ranges are split first, and those that cannot reach the best documents so far are never opened.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from txnrisk.session import materialize, ship_package

#: Maps ASCII bytes that are neither letters nor digits to spaces.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Items are sought in parts of about so many characters; a grid has so many documents; so many ranges are split at once.
ITEM_CHARS, GRID_DOCS, RANGES = 8_000_000, 8_192, 512
#: Parts of up to 2 ** ONE_ROW documents hold a single term.
ONE_ROW = 5
#: Which of the parts below one comes at each quarter: the number of parts before it, or -1 if the quarter is empty.
QUARTERS = np.array([[(mask & (1 << q) - 1).bit_count() if mask >> q & 1 else -1 for q in range(4)] for mask in range(16)], dtype=np.int64)


def terms_of(text: str | None) -> list[bytes]:
    """The runs of ASCII letters, digits and all other characters beyond ASCII, with A to Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(TERM_BYTES).split()


class ImpactTree:
    """A K2-treap over (term, document, impact), with documents numbered from 0."""

    def __init__(self, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray, size: int):
        self.height = max(int(size - 1).bit_length(), ONE_ROW)
        keys = terms >> (self.height - ONE_ROW)
        for bit in range(self.height - 1, -1, -1):
            row = terms >> (bit - ONE_ROW) & 1 if bit >= ONE_ROW else 0
            keys = keys << 2 | row << 1 | docs >> bit & 1
        order = np.argsort(keys)
        keys, peaks, masks = keys[order], impacts[order], np.zeros(len(keys), dtype=np.int64)
        levels, first = [], np.zeros(len(keys), dtype=np.int64)
        for level in range(self.height + 1):
            levels.append((masks, first, peaks))
            if level < self.height:
                above = keys >> 2
                first = np.flatnonzero(np.concatenate([[True], above[1:] != above[:-1]])[: len(above)])
                if len(above):
                    masks, peaks = np.bitwise_or.reduceat(1 << (keys & 3), first), np.maximum.reduceat(peaks, first)
                keys = above[first]
        # all levels one after another, from the leaves up, behind an empty part with the number 0
        starts = np.cumsum([1] + [len(x[0]) for x in levels])
        self.masks = np.concatenate([[0]] + [x[0] for x in levels])
        self.peaks = np.concatenate([[0]] + [x[2] for x in levels])
        self.first = np.concatenate([[0]] + [x[1] + (starts[i - 1] if i else 0) for i, x in enumerate(levels)])
        self._roots, self._root_start = keys, starts[-2]

    def best(self, terms: np.ndarray, weights: np.ndarray, least: int, wanted: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(documents, scores) of at least ``least``, all that are among the ``wanted`` best included."""
        strip = terms >> (self.height - ONE_ROW)
        at = np.minimum(np.searchsorted(self._roots, strip), max(len(self._roots) - 1, 0))
        found = self._roots[at] == strip if len(self._roots) else np.zeros(len(terms), dtype=bool)
        terms, weights, parts = terms[found], weights[found], (at[found] + self._root_start)[None, :]
        level, column, bound = np.array([self.height]), np.array([0]), (self.peaks[parts] * weights).sum(axis=1)
        scores = np.empty(0, dtype=np.int64)
        while len(level):
            open_ = bound >= least
            if len(bound) > RANGES:
                cut = np.partition(bound, -RANGES)[-RANGES]
                now = open_ & (bound >= cut)
            else:
                now = open_
            later = open_ & ~now
            rows = np.where(level[now] > ONE_ROW, level[now] - 1 - ONE_ROW, 62)
            side = (terms >> rows[:, None] & 1) << 1
            masks, first = self.masks[parts[now]], self.first[parts[now]]
            below = []
            for half in (0, 1):
                quarter = QUARTERS[masks, side | half]
                below.append(np.where(quarter >= 0, first + quarter, 0))
            below = np.concatenate(below)
            deeper, columns = np.tile(level[now] - 1, 2), np.concatenate([column[now] * 2, column[now] * 2 + 1])
            bounds = (self.peaks[below] * weights).sum(axis=1)
            leaf = (deeper == 0) & (bounds >= least)
            if leaf.any():
                yield columns[leaf], bounds[leaf]
                scores = np.concatenate([scores, bounds[leaf]])
                if len(scores) >= wanted:
                    scores = np.partition(scores, -wanted)[-wanted:]
                    least = max(least, int(scores.min()))
            on = (deeper > 0) & (bounds >= least)
            level, column, bound = (np.concatenate([a[later], b[on]]) for a, b in ((level, deeper), (column, columns), (bound, bounds)))
            parts = np.concatenate([parts[later], below[on]])


def _postings(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, counts) of every document: the terms in it, and how often those with a number come."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for doc, text in zip(b["doc_id"], b["text"]):
                terms = terms_of(text)
                known = np.array([t for t in map(numbers.get, terms) if t is not None], dtype=np.int64)
                rows.append((doc, len(terms), *np.unique(known, return_counts=True)))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "terms", "counts"]).astype({"doc_id": b["doc_id"].dtype})

    return docs.select("doc_id", "text").mapInPandas(count, "doc_id long, n long, terms array<int>, counts array<int>")


def _search_part(docs: DataFrame, items: list[list[bytes]], wanted: int) -> DataFrame:
    """(item, rank, doc_id, score), where item is the place in ``items``."""
    numbers = {t: i for i, t in enumerate(sorted({t for item in items for t in item}))}
    postings = materialize(_postings(docs, numbers))
    total = postings.where("n > 0").agg(F.count("*").alias("docs"), F.sum("n").alias("terms")).first()
    held = dict(postings.select(F.explode("terms").alias("t")).groupBy("t").count().collect())
    # frequent terms get neighbouring rows, so that the parts of rare ones stay empty
    ranked = sorted(held, key=lambda t: (-held[t], t))
    row = np.full(len(numbers), -1)
    row[ranked] = np.arange(len(ranked))
    weight = np.array([floor(1000 * log((2 * total["docs"] + 2) / (2 * held[t] + 1))) for t in ranked], dtype=np.int64)
    queries = []
    for item in items:
        counts = Counter(r for r in row[[numbers[t] for t in item]] if r >= 0) if item else {}
        terms = np.array(sorted(counts), dtype=np.int64)
        queries.append((terms, weight[terms] * np.array([counts[t] for t in terms], dtype=np.int64)))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [pd.DataFrame({"doc_id": pd.Series(dtype="Int64"), "score": pd.Series(dtype="int64")}) for _ in queries]

        def add(grid: pd.DataFrame) -> None:
            sizes = grid["terms"].map(len).to_numpy()
            terms, counts = row[np.concatenate(grid["terms"].to_list())], np.concatenate(grid["counts"].to_list()).astype(np.int64)
            length = 75 + 25 * grid["n"].to_numpy() * total["docs"] // total["terms"]
            impacts = 1_000_000_000 * counts // (1000 * counts + 12 * np.repeat(length, sizes))
            tree = ImpactTree(terms, np.repeat(np.arange(len(grid)), sizes), impacts, len(grid))
            ids = grid["doc_id"].astype("Int64")
            for i, (rows, weights) in enumerate(queries):
                least = int(best[i]["score"].iloc[-1]) if len(best[i]) == wanted else 1
                found = [pd.DataFrame({"doc_id": ids.iloc[d].array, "score": s}) for d, s in tree.best(rows, weights, least, wanted)]
                if found:
                    best[i] = pd.concat([best[i], *found]).sort_values(["score", "doc_id"], ascending=[False, True])[:wanted]

        waiting, size = [], 0
        for b in batches:
            b = b[b["terms"].map(len) > 0]
            waiting.append(b)
            size += len(b)
            if size >= GRID_DOCS:
                add(pd.concat(waiting, ignore_index=True))
                waiting, size = [], 0
        if size:
            add(pd.concat(waiting, ignore_index=True))
        for i, found in enumerate(best):
            if len(found):
                yield found.assign(item=i)

    found = postings.mapInPandas(search, "doc_id long, score long, item int")
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def search(docs: DataFrame, items: DataFrame, wanted: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``wanted`` documents with the highest scores above 0 for each item.

    A term's weight grows with its rarity, and its count in a document counts the less the higher it is and the longer
    the document; a term that comes again in the item counts again. Documents with equal scores are ordered by
    ``doc_id``, null last. Null and empty texts match nothing. Repeated documents are ranked one by one, and each row of
    ``items`` is searched for on its own, also if ids repeat. Items are sought in parts of bounded size, so a large query
    set takes several passes over the documents.
    """
    spark = docs.sparkSession
    ship_package(spark)
    asked = materialize(items.select("item_id", "text"))
    passes = 1 + (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // ITEM_CHARS
    results = []
    for i in range(passes):
        part = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).collect()
        names = spark.createDataFrame([(n, r["item_id"]) for n, r in enumerate(part)], f"item int, item_id {asked.schema['item_id'].dataType.simpleString()}")
        found = _search_part(docs, [terms_of(r["text"]) for r in part], wanted)
        results.append(found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    result = results[0]
    for more in results[1:]:
        result = result.union(more)
    return result
