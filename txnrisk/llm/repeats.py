"""Removes passages that other documents, or the same one, hold already.

A passage of ``length`` words or more is a repeat if it starts earlier, too. Anchors find it: of all short word runs in
``length`` consecutive words the one with the smallest hash is chosen, so equal passages choose equal anchors. Windows
of ``length`` words that follow one another and choose the same anchor form a stretch. Documents are joined on anchors:

* An anchor that comes once lies in no repeat.
* Of equal stretches around an anchor all but the first are repeats as a whole.
* Where the words around an anchor differ, its windows are compared one by one, which extends the match in either
  direction as far as it goes.

Every group is reduced to its first member while it is counted, so no pairs arise however often a passage comes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from txnrisk.session import materialize, ship_package

#: Odd multipliers of the two hashes of a word run.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
MASK = (1 << 64) - 1


class WordHashes:
    """Hashes of any run of words of one text, each in constant time."""

    def __init__(self, words: list[bytes]):
        self.size = len(words)
        self._hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=self.size)
        self._sums = {}

    def runs(self, start: np.ndarray, end: np.ndarray, kind: int = 0) -> np.ndarray:
        """The hash of the words from ``start`` to before ``end``; ``kind`` chooses one of two independent hashes."""
        if kind not in self._sums:
            base = BASES[kind]
            powers = np.full(self.size + 1, base, dtype=np.uint64)
            powers[0] = 1
            inverse = np.full(self.size + 1, pow(base, -1, 1 << 64), dtype=np.uint64)
            inverse[0] = 1
            h = self._hashes if kind == 0 else (self._hashes ^ self._hashes >> np.uint64(31)) * np.uint64(BASES[0])
            sums = np.zeros(self.size + 1, dtype=np.uint64)
            np.cumsum(h * np.cumprod(powers)[:-1], out=sums[1:])
            self._sums[kind] = sums, np.cumprod(inverse)
        sums, inverse = self._sums[kind]
        found = (sums[end] - sums[start]) * inverse[start]
        return (found ^ found >> np.uint64(32)) * np.uint64(BASES[1])


def split_words(text: str | None) -> list[bytes]:
    """The words of ``text``, which end at ASCII white space."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def stretches(words: WordHashes, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """(hash of the anchor, hash of all words, start, number of windows) of each stretch."""
    if words.size < length:
        return tuple(np.empty(0, dtype=t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    at = np.arange(words.size - anchor + 1, dtype=np.int64)
    hashes = words.runs(at, at + anchor)
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)  # of equal hashes the first one counts
    covered, wanted = 1, length - anchor + 1
    while covered < wanted:
        step = min(covered, wanted - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    chosen = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    start = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
    end = np.append(start[1:], len(chosen))
    return hashes[chosen[start]], words.runs(start, end - 1 + length), start, end - start


def _signed(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64)


def _windows(codes: np.ndarray, length: int) -> np.ndarray:
    """The windows of stretches that are given as start * length + number of windows."""
    start, n = np.divmod(codes, length)
    return np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())


def _numbered(docs: DataFrame) -> DataFrame:
    """``row``, doc_id and text; ``row`` is the doc_id, or a number in the same order if ids are missing or repeated."""
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return docs.select(F.col("doc_id").alias("row"), "doc_id", "text")
    ordered = docs.select("doc_id", "text").orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    return materialize(ordered.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"))


def drop_repeats(docs: DataFrame, length: int = 20, anchor: int = 6) -> DataFrame:
    """(doc_id, n_words, n_removed, text) of every document without the words of passages that came earlier.

    A word goes if it lies in ``length`` consecutive words of the document that also start earlier: in a document with
    a smaller ``doc_id``, or further up in the same one. All passages are judged before any is removed. The words that
    stay are joined by one space; words end at ASCII white space. Null and empty texts have no words. Documents without
    an id come last; those that share an id follow one another in an order that their texts decide. Repeated rows are
    documents of their own. No rows give an empty result. Only ``doc_id`` and ``text`` are read.
    """
    if not 1 <= anchor <= length:
        raise ValueError("an anchor has at least one word and at most all words of a passage")
    ship_package(docs.sparkSession)
    texts = _numbered(docs)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [stretches(WordHashes(split_words(text)), length, anchor) for text in b["text"]]
            hashes, context, start, n = (np.concatenate(column) for column in zip(*found))
            rows = np.repeat(b["row"].to_numpy(), [len(f[0]) for f in found])
            yield pd.DataFrame({"anchor": _signed(hashes), "context": _signed(context), "row": rows, "code": start * length + n})

    found = texts.select("row", "text").mapInPandas(find, "anchor long, context long, row long, code long")
    several = materialize(found.groupBy("anchor").count().where("count > 1").select("anchor"))
    shared = materialize(found.join(several, "anchor", "left_semi"))
    first = shared.groupBy("anchor", "context").agg(F.min(F.struct("row", "code")).alias("at")).select("at.row", "at.code", F.lit(True).alias("first"))
    marks = shared.select("row", "code", F.lit(False).alias("first")).union(first).groupBy("row").agg(
        F.collect_list(F.when(~F.col("first"), F.col("code"))).alias("stretches"), F.collect_list(F.when(F.col("first"), F.col("code"))).alias("firsts"),
    )
    marks = materialize(marks)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [(np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))]
            for row, text, firsts in zip(b["row"], b["text"], b["firsts"]):
                if firsts is not None and len(firsts):
                    words, at = WordHashes(split_words(text)), _windows(np.asarray(firsts), length)
                    found.append((words.runs(at, at + length), words.runs(at, at + length, 1), np.full(len(at), row), at))
            one, other, rows, start = (np.concatenate(column) for column in zip(*found))
            yield pd.DataFrame({"a": _signed(one), "b": _signed(other), "row": rows, "start": start})

    # both joins take the texts in the same form, so that they are shuffled once
    body = texts.select("row", "doc_id", "text")
    windows = body.join(marks.select("row", "firsts"), "row", "left").mapInPandas(compare, "a long, b long, row long, start long")
    new = windows.groupBy("a", "b").agg(F.min(F.struct("row", "start")).alias("at")).groupBy("at.row").agg(F.collect_list("at.start").alias("new"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for doc, text, codes, kept in zip(b["doc_id"], b["text"], b["stretches"], b["new"]):
                words = split_words(text)
                size = len(words)
                if codes is not None:
                    change = np.zeros(size + 1, dtype=np.int64)
                    again = np.setdiff1d(_windows(np.asarray(codes), length), [] if kept is None else kept)
                    change[again] += 1
                    change[again + length] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
                rows.append((doc, size, size - len(words), b" ".join(words).decode("utf-8", "surrogatepass")))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "text"]).astype({"doc_id": b["doc_id"].dtype})

    marked = body.join(marks.select("row", "stretches"), "row", "left").join(new, "row", "left")
    return marked.select("doc_id", "text", "stretches", "new").mapInPandas(cut, "doc_id long, n_words long, n_removed long, text string")
