"""Near duplicates by SimHash fingerprints, found through Golay code words.

A document's fingerprint has 64 bits; near duplicates differ in few of them. The perfect Golay code of
length 23 has a code word within 3 bits of every 23-bit word. So two segments that differ in one bit share a
code word if one gives the word nearest to it and the other gives those nearest to it and to its neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from txnrisk.operators.components import connected_components
from txnrisk.session import materialize, ship_package

#: (lowest bit, bits) of the three segments of a fingerprint.
SEGMENTS = ((0, 23), (23, 23), (46, 18))
#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, which generates the code.
GENERATOR = 0b110001110101
#: Three segments with at most three wrong bits among them: see ``golay_keys``.
MOST_BITS = 3


def fingerprint(text: str | None, words: int = 3) -> int:
    """A bit is 1 if it is set in more than half of the hashes of all word shingles, repeats included.

    A to Z are lower-cased and words end at ASCII white space. A text with fewer words is one shingle;
    a text without words, or null, has the fingerprint 0.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    shingles = [b" ".join(s) for s in zip(*(found[i:] for i in range(words)))] or [b" ".join(found)]
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(shingles), 100_000):
        hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles[at : at + 100_000]], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(shingles)).tobytes(), "big")


def _remainder(words: np.ndarray) -> np.ndarray:
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GENERATOR << (bit - 11), 0)
    return words


def _corrections() -> np.ndarray:
    """For each remainder, the pattern of at most 3 wrong bits that leaves it."""
    errors = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)], dtype=np.int64)
    table = np.zeros(1 << 11, dtype=np.int64)
    table[_remainder(errors)] = errors
    return table


CORRECTIONS = _corrections()


def code_index(words: np.ndarray) -> np.ndarray:
    """The index (12 bits) of the only code word within 3 bits of each 23-bit word."""
    return (words ^ CORRECTIONS[_remainder(words)]) >> 11


def near_indices(words: np.ndarray, bits: int) -> np.ndarray:
    """The code indices of each word and of all words that differ from it in one of the lowest ``bits``.

    A word within 2 bits of a code word has this one only, any other word has 6 at most; -1 fills the row.
    """
    found = np.sort(code_index(np.stack([words] + [words ^ (1 << b) for b in range(bits)], axis=1)), axis=1)
    found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
    return np.sort(found, axis=1)[:, ::-1][:, :6]


def golay_keys(prints: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Keys under which fingerprints are kept, and under which they are sought: (row numbers, keys) of each.

    If two fingerprints differ in at most 3 bits, then either one of the three segments is equal and another
    differs in one bit at most, or each segment differs in exactly one bit. Keys of the first kind hold a whole
    segment and a code index. Those of the second kind hold three code indices; as three bits change the
    parity, only odd fingerprints are kept and only even ones sought there. No pair is missed.
    """
    prints = prints.astype(np.uint64)
    parts = [(prints >> np.uint64(low) & np.uint64((1 << n) - 1)).astype(np.int64) for low, n in SEGMENTS]
    own = [code_index(p) for p in parts]
    near = [near_indices(p, n) for p, (_, n) in zip(parts, SEGMENTS)]
    odd = np.bitwise_count(prints) % 2 == 1
    kept, sought = [], []
    rows = np.arange(len(prints))
    for kind, (i, j) in enumerate((i, j) for i in range(3) for j in range(3) if i != j):
        head = (np.int64(kind) << 60) | (parts[i] << 12)
        kept.append((rows, head | own[j]))
        r, c = np.nonzero(near[j] >= 0)
        sought.append((r, head[r] | near[j][r, c]))
    head = np.int64(6) << 60
    kept.append((rows[odd], head | own[0][odd] << 24 | own[1][odd] << 12 | own[2][odd]))
    r, keys = rows[~odd], np.zeros(int((~odd).sum()), dtype=np.int64)
    for found in near:
        at, c = np.nonzero(found[r] >= 0)
        r, keys = r[at], keys[at] << 12 | found[r[at], c]
    sought.append((r, head | keys))
    return tuple((np.concatenate([x[0] for x in side]), np.concatenate([x[1] for x in side])) for side in (kept, sought))


def with_fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id`` and ``print``, the fingerprint of ``text`` as a signed long."""
    ship_package(docs.sparkSession)

    def prints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "print": np.array([fingerprint(t, words) for t in b["text"]], dtype=np.uint64).astype(np.int64)})

    return docs.select("doc_id", "text").mapInPandas(prints, "doc_id long, print long")


def linked_prints(prints: DataFrame) -> DataFrame:
    """All pairs (a, b) of the distinct fingerprints in ``prints`` that differ in 1 to 3 bits."""

    def keys(side: int):
        def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for b in batches:
                own = b["print"].to_numpy()
                rows, found = golay_keys(own)[side]
                yield pd.DataFrame({"key": found, "print": own[rows]})

        return prints.mapInPandas(emit, "key long, print long")

    kept, sought = keys(0).withColumnRenamed("print", "a"), keys(1).withColumnRenamed("print", "b")
    return kept.join(sought.hint("merge"), "key").where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MOST_BITS)).select("a", "b")


def near_duplicates(docs: DataFrame, words: int = 3) -> DataFrame:
    """(doc_id, print, component_id) of every row: documents link if their fingerprints differ in at most 3 bits.

    ``component_id`` is the smallest ``doc_id`` that is reached over links. Documents with equal fingerprints
    count as one in the search, so exact copies make no pairs. All joined tables grow with the documents, so none is
    broadcast: the driver holds no part of them. Null and empty texts have the fingerprint 0 and
    link like others. Repeated rows stay. No rows give an empty result. Only ``doc_id`` and ``text`` are read.
    """
    prints = materialize(with_fingerprints(docs, words))
    first = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("first")))
    groups = connected_components(linked_prints(first.select("print")))
    members = first.join(groups.hint("merge"), first["print"] == groups["node"], "left").select("print", "first", F.coalesce("component", "print").alias("component"))
    smallest = members.groupBy("component").agg(F.min("first").alias("component_id"))
    named = members.join(smallest.hint("merge"), "component").select("print", "component_id")
    return prints.join(named.hint("merge"), "print").select("doc_id", "print", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = 3) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest ``doc_id``. Columns stay as they are.

    Rows are told apart by a number of their own, so null and repeated ids lose no text; a null id comes last.
    """
    row = "near_duplicates_row"
    rows = materialize(docs.withColumn(row, F.monotonically_increasing_id()))
    groups = near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"), words).select(F.col("doc_id").alias(row), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))[row].alias(row)
    kept = materialize(groups.join(rows.select(row, "doc_id").hint("merge"), row).groupBy("component_id").agg(first).select(row))
    return rows.join(kept.hint("merge"), row, "left_semi").select(*docs.columns)
