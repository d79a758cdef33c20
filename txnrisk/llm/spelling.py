"""Groups spelling variants: rare words that are one edit away from a much more frequent word.

Two words that differ by one edit share their first or their last half. So words are dealt into blocks by each half,
and a block is searched as a sorted list: words that follow one another share a prefix, and the row of the edit matrix
for this prefix is computed once for all of them. Only the three cells around the diagonal can hold one edit or less.
Where all three hold more, every word with that prefix is skipped.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from txnrisk.session import materialize, ship_package

#: Maps every byte of a Latin-1 text but the letters A to Z, a to z and U+00C0 to U+00FF to a space.
LETTERS = bytes(b if chr(b).isascii() and chr(b).isalpha() or b >= 0xC0 else 32 for b in range(256))
#: A task passes its counts on when it holds so many words, and searches blocks of about so many letters at a time.
WORDS_HELD, LETTERS_HELD = 500_000, 4_000_000


def words_of(text: str) -> list[bytes]:
    """The runs of letters in ``text`` as Latin-1, with A to Z lower-cased."""
    return text.encode("latin-1", "replace").lower().translate(LETTERS).split()


def in_slices(rows: pd.DataFrame, size: int = 10_000) -> Iterator[pd.DataFrame]:
    """Many rows in parts that are small enough for a batch."""
    return (rows[at : at + size] for at in range(0, len(rows), size))


def word_counts(docs: DataFrame, least_letters: int = 6) -> DataFrame:
    """(word, n) for every word of ``text`` with at least ``least_letters`` letters."""
    ship_package(docs.sparkSession)

    def tables(held: Counter) -> Iterator[pd.DataFrame]:
        yield from in_slices(pd.DataFrame([(w.decode("latin-1"), n) for w, n in held.items()], columns=["word", "n"]))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = Counter()
        for b in batches:
            for text in b["text"]:
                if text:
                    held.update(w for w in words_of(text) if len(w) >= least_letters)
                if len(held) > WORDS_HELD:
                    yield from tables(held)
                    held = Counter()
        yield from tables(held)

    return docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def one_edit_apart(letters: np.ndarray, blocks: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (i, j) of words in the same block that differ by exactly one edit.

    ``letters`` has one word in each row, filled up with at least two zeros; the rows are sorted by block and word,
    without repeats. The words of a block share their first ``known`` letters, so the search starts behind these.
    """
    n, width = letters.shape
    sizes = (letters != 0).sum(axis=1)
    differs = np.ones(n + 1, dtype=np.int64) * -1  # the first letter in which a word differs from the one before it
    if n > 1:
        differs[1:n] = np.where(blocks[1:] == blocks[:-1], (letters[1:] != letters[:-1]).argmax(axis=1), -1)
    found = []
    first = np.flatnonzero(differs[:n] < 0)
    last = np.append(first[1:], n)
    of = np.repeat(np.arange(len(first)), last - first)
    # one entry for each word and range of words that may be near it: the range, and the cells at -1, 0 and +1
    word, low, high = np.arange(n), first[of], last[of]
    left, mid, right = (np.full(n, v, dtype=np.int8) for v in (1, 0, 1))
    waiting = known[word]
    padded = np.pad(letters, ((0, 0), (1, 2)))
    for depth in range(int(known.min()) if n else 0, width):
        now = waiting <= depth
        later = [a[~now] for a in (word, low, high, left, mid, right, waiting)]
        word, low, high, left, mid, right, waiting = (a[now] for a in (word, low, high, left, mid, right, waiting))
        starts = np.flatnonzero(differs <= depth)  # the ranges that share one letter more; n ends the last one
        rank = np.searchsorted(starts, np.stack([low, high]))
        parts = rank[1] - rank[0]
        entry = np.repeat(np.arange(len(word)), parts)
        part = np.arange(len(entry)) - np.repeat(np.cumsum(parts) - parts, parts) + rank[0][entry]
        word, left, mid, right, waiting = (a[entry] for a in (word, left, mid, right, waiting))
        low, high = starts[part], starts[part + 1]
        letter = letters[low, depth]
        ended = letter == 0
        rest = sizes[word] - depth
        edits = np.select([rest == -1, rest == 0, rest == 1], [left, mid, right], 2)
        hit = ended & (edits == 1)
        found.append((word[hit], low[hit]))
        # the next row of the matrix: replace, skip a letter of the other word, skip a letter of this word
        own = [padded[word, depth + k] != letter for k in (0, 1, 2)]
        a = np.minimum(left + own[0], mid + 1)
        b = np.minimum(np.minimum(mid + own[1], right + 1), a + 1)
        c = np.minimum(right + own[2], b + 1)
        on = ~ended & (np.minimum(np.minimum(a, b), c) <= 1)
        word, low, high, left, mid, right, waiting = (
            np.concatenate([x[on].astype(y.dtype), y]) for x, y in zip((word, low, high, a, b, c, waiting), later)
        )
    return tuple(np.concatenate([f[k] for f in found]) if found else np.empty(0, dtype=np.int64) for k in (0, 1))


def _near_in(block: pd.DataFrame) -> pd.DataFrame:
    """The near pairs of whole blocks, sorted by ``half``, ``longest``, ``forward`` and ``spelt``."""
    longest, forward = block["longest"].to_numpy(), block["forward"].to_numpy()
    spelt = np.array([w.encode("latin-1") for w in block["spelt"]], dtype=f"S{int(longest.max()) + 2}")
    letters = spelt.view(np.uint8).reshape(len(spelt), -1)
    blocks = block.groupby(["half", "longest", "forward"], sort=False).ngroup().to_numpy()
    i, j = one_edit_apart(letters, blocks, longest // 2)
    sizes = (letters != 0).sum(axis=1)
    keep = np.maximum(sizes[i], sizes[j]) == longest[i]
    i, j = i[keep], j[keep]
    word, n = block["word"].to_numpy(), block["n"].to_numpy()
    # words that share both halves have met in the block of the first half
    again = np.array([not f and a[:h] == b[:h] for f, a, b, h in zip(forward[i], word[i], word[j], longest[i] // 2)], dtype=bool)
    i, j = i[~again], j[~again]
    return pd.DataFrame({"word": word[i], "near": word[j], "near_n": n[j]})


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for all pairs of ``words`` (word, n) that differ by one letter more, less or replaced.

    Each pair comes once in either direction. Words are distinct, of Latin letters and two letters long at least.
    """
    ship_package(words.sparkSession)
    size = F.length("word")
    sides = words.withColumn("longest", F.explode(F.array(size, size + 1))).withColumn("forward", F.explode(F.array(F.lit(True), F.lit(False))))
    spelt = sides.withColumn("spelt", F.when(F.col("forward"), F.col("word")).otherwise(F.reverse("word")))
    blocks = spelt.withColumn("half", F.expr("left(spelt, longest div 2)"))
    key = ["half", "longest", "forward"]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, letters = [], 0
        for b in batches:
            if b.empty:
                continue
            held.append(b)
            letters += int(b["longest"].max()) * len(b)
            if letters > LETTERS_HELD:
                rows = pd.concat(held, ignore_index=True)
                open_block = (rows[key] == rows[key].iloc[-1]).all(axis=1)
                if not open_block.all():
                    yield from in_slices(_near_in(rows[~open_block].reset_index(drop=True)))
                    rows = rows[open_block]
                held, letters = [rows], int(rows["longest"].max()) * len(rows)
        if held:
            yield from in_slices(_near_in(pd.concat(held, ignore_index=True)))

    return blocks.repartition(*key).sortWithinPartitions("longest", "half", "forward", "spelt").mapInPandas(search, "word string, near string, near_n long")


def spelling_variants(docs: DataFrame, least_letters: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of ``text`` that is long and frequent enough.

    Words are runs of the letters A to Z and U+00C0 to U+00FF, A to Z lower-cased; ``n`` counts them over all texts and
    ``n_near`` the listed words that are one edit away. ``form`` is the most frequent of these, the first in code point
    order of equally frequent ones, if it is at least ``times`` as frequent as the word; ``form_n`` is its count.
    ``root`` is reached by going on from form to form. Null and empty texts have no words, and no text gives no rows.
    Repeated rows count again. Only ``text`` is read.
    """
    if least_letters < 2 or times < 2:
        raise ValueError("least_letters and times must be 2 or more")
    words = materialize(word_counts(docs, least_letters).where(F.col("n") >= least_count))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    formed = words.join(near, "word", "left").withColumn("frequent", -F.col("best.n") >= times * F.col("n"))
    formed = materialize(formed.select(
        "word", F.when(F.col("frequent"), F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("frequent"), -F.col("best.n")).alias("form_n"),
    ))
    # a form is ``times`` as frequent as its word, so chains are short; each round doubles the steps taken
    most = formed.agg(F.max("n")).first()[0] or 1
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(ceil(log(1 + log(most, times), 2))):
        step = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(step, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
