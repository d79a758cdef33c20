"""Benchmark passages in training documents, found by spaced seeds.

A spaced seed is a mask over a run of words: it hashes some of the positions and ignores the others, so
words that were replaced at ignored positions do not hide a copied passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from txnrisk.llm.frames import spare_name
from txnrisk.session import materialize, ship_package

#: Each mask counts 6 of at most 12 words; 1 marks a word that counts. Wherever up to a fifth of the words of a
#: passage of 12 or more are replaced, one of the masks fits between them.
MASKS = ("1110111", "1101001011", "110010001011")
#: Words compared on either side of a hit.
AROUND = 40
#: Bits of the filter of benchmark hashes that each scan of documents holds (8 MB).
FILTER_BITS = 26


#: Bytes that belong to words: ASCII letters and digits, and all of other alphabets.
IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_POWERS = np.cumprod(np.full(1024, 0x9E3779B97F4A7C15, dtype=np.uint64))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(hash, number of the text) of every word of the texts. Case does not count, and signs divide words."""
    data = [t.lower().encode() for t in texts]
    letters = np.frombuffer(b" ".join(data) + b" ", dtype=np.uint8)
    edges = np.flatnonzero(np.diff(IN_WORD[letters], prepend=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, int)
    place = np.arange(len(letters))
    place -= np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(letters)]])))
    sums = np.add.reduceat(np.where(IN_WORD[letters], letters, 0) * _POWERS[place & 1023], starts)
    sums = (sums ^ sums >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    limits = np.cumsum([len(d) + 1 for d in data])
    return sums ^ sums >> np.uint64(32), np.searchsorted(limits, starts, side="right")


def seed_hashes(words: np.ndarray, mask: str, salt: int) -> np.ndarray:
    """The mask's hash at each position where it fits."""
    fits = max(0, len(words) - len(mask) + 1)
    total = np.full(fits, salt + 1, dtype=np.uint64)
    for i, counts in enumerate(mask):
        if counts == "1":
            total = (total ^ words[i : i + fits]) * np.uint64(0x9E3779B97F4A7C15)
            total ^= total >> np.uint64(29)
    return total


def _blocks(batches: Iterator[pd.DataFrame], column: str, letters: int = 250_000) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Ids and texts in blocks of about so many letters; a text is never cut."""
    for batch in batches:
        texts = batch["text"].fillna("").tolist()
        block = np.cumsum([len(t) for t in texts]) // letters
        for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(block)) + 1):
            yield batch[column].to_numpy()[part], [texts[i] for i in part]


def _hits(column: str, known: np.ndarray | None):
    """Rows (id, at, seed, around) for all seeds of each text, or only for those in the filter ``known``."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, texts in _blocks(batches, column):
            words, of = word_hashes(texts)
            begins = np.searchsorted(of, np.arange(len(texts)))
            around = np.arange(-AROUND, AROUND + max(map(len, MASKS)))
            for salt, mask in enumerate(MASKS):
                seeds = seed_hashes(words, mask, salt)
                fits = of[: len(seeds)] == of[len(mask) - 1 :][: len(seeds)]
                if known is not None:
                    place = seeds >> np.uint64(64 - FILTER_BITS)
                    fits &= known[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1
                at = np.flatnonzero(fits)
                again = pd.DataFrame({"of": of[at], "seed": seeds[at]}).duplicated(keep=False).to_numpy()
                several = np.zeros(len(words), dtype=bool)
                several[at[again]] = True
                for part in np.array_split(at, len(at) // 10_000 + 1):
                    if len(part):
                        near = part[:, None] + around
                        inside = np.clip(near, 0, len(words) - 1)
                        own = (near == inside) & (of[inside] == of[part][:, None])
                        values = np.where(own, (words[inside] >> np.uint64(33)).astype(np.int32) | 1, 0)
                        # places of a seed in a text count once if the words around are the same too (one word over and over)
                        twice = np.flatnonzero(several[part])
                        same = pd.DataFrame({"of": of[part[twice]], "seed": seeds[part[twice]], "around": [v.tobytes() for v in values[twice]]}).duplicated()
                        keep = np.delete(np.arange(len(part)), twice[same.to_numpy(dtype=bool)])
                        part, values = part[keep], values[keep]
                        yield pd.DataFrame({"id": ids[of[part]], "at": part - begins[of[part]], "seed": seeds[part].astype(np.int64), "around": list(values)})

    return find


HIT = "id long, at long, seed long, around array<int>"


def _filter(seeds: DataFrame) -> np.ndarray:
    """A bit map of fixed size in which the place of every seed is set."""
    place = seeds.select(F.shiftrightunsigned("seed", 64 - FILTER_BITS).alias("place"))
    bits = place.groupBy(F.shiftright("place", 3).alias("byte")).agg(F.expr("bit_or(shiftleft(1, cast(place % 8 as int)))").alias("bits")).toPandas()
    known = np.zeros(1 << (FILTER_BITS - 3), dtype=np.uint8)
    known[bits["byte"].to_numpy(dtype=np.int64)] = bits["bits"].to_numpy(dtype=np.uint8)
    return known


def overlap(a: np.ndarray, b: np.ndarray, min_words: int, share: float) -> tuple[np.ndarray, np.ndarray]:
    """For rows of aligned words, the longest run with the wanted share of equal words: (words in it, words that are equal).

    Both are 0 where no run of ``min_words`` has that share. 0 stands for no word; no run goes beyond a text's end.
    """
    wanted = Fraction(share).limit_denominator(10_000)
    same = (a == b) & (a != 0)
    # a run has the share if its gains, in whole numbers, do not sum to less than 0
    gain = np.where(same, wanted.denominator - wanted.numerator, -wanted.numerator)
    gain[(a == 0) | (b == 0)] = -wanted.denominator * a.shape[1]
    start = np.zeros((len(a), 1), dtype=np.int64)
    gains, equal = np.hstack([start, np.cumsum(gain, axis=1)]), np.hstack([start, np.cumsum(same, axis=1)])
    n_words, n_equal = np.zeros(len(a), dtype=np.int64), np.zeros(len(a), dtype=np.int64)
    left = np.arange(len(a))
    for n in range(a.shape[1], max(min_words, 1) - 1, -1):
        fits = gains[left, n:] >= gains[left, :-n]
        found = fits.any(axis=1)
        rows = left[found]
        # of runs that are equally long, the one with the most equal words
        n_words[rows], n_equal[rows] = n, np.where(fits[found], equal[rows, n:] - equal[rows, :-n], 0).max(axis=1)
        left = left[~found]
    return n_words, n_equal


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, min_words: int = 12, share: float = 0.8) -> DataFrame:
    """Which documents hold a passage of which benchmark item: (doc_id, item_id, n_words, n_equal, doc_word).

    A passage is at least ``min_words`` words of an item that stand in the document in the same order, with at
    least ``share`` of them equal; the longest one found per pair is returned, measured up to 40 words to
    either side of the seed. ``doc_word`` is the position of the seed in the document, from 0.

    Equal items count once, under their smallest ``item_id``. Null, empty and shorter texts have no passage.
    Repeated documents give one row for each ``doc_id``. Only ``doc_id``, ``item_id`` and ``text`` are read.
    """
    ship_package(docs.sparkSession)
    items = benchmark.where("text is not null").groupBy("text").agg(F.min("item_id").alias("item_id"))
    known = materialize(items.mapInPandas(_hits("item_id", None), HIT))
    hits = docs.select("doc_id", "text").mapInPandas(_hits("doc_id", _filter(known)), HIT)
    pairs = hits.withColumnsRenamed({"id": "doc_id", "at": "doc_word"}).join(known.select(F.col("id").alias("item_id"), "seed", F.col("around").alias("other")), "seed")

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                n, equal = overlap(np.stack(b["around"]), np.stack(b["other"]), min_words, share)
                found = b[["doc_id", "item_id", "doc_word"]].assign(n_words=n, n_equal=equal)
                yield found[n > 0]

    found = pairs.select("doc_id", "item_id", "doc_word", "around", "other").mapInPandas(verify, "doc_id long, item_id long, doc_word long, n_words long, n_equal long")
    best = F.max(F.struct("n_equal", "n_words", (-F.col("doc_word")).alias("at"))).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.n_words", "best.n_equal", (-F.col("best.at")).alias("doc_word"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark passage; columns stay as they are.

    Documents are told apart by a hash of their text, so null and repeated ids have no effect.
    """
    text = F.xxhash64("text")
    leaks = benchmark_overlaps(docs.select(text.alias("doc_id"), "text"), benchmark, **options)
    leaked = spare_name(docs, "leaked")
    return docs.join(materialize(leaks.select(F.col("doc_id").alias(leaked)).distinct()), text == F.col(leaked), "left_anti")
