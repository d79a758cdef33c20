"""Toxicity scores from a learned lexicon, matched with spelling errors, and the words around each match.

Lexicon entries are words or word beginnings, kept in a trie. A Levenshtein automaton runs over the trie and a
word at once; its states are built when they are first met, so most words cost one dictionary access per letter
and stop after a few letters.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from txnrisk.llm.frames import first_by_hash
from txnrisk.session import materialize, ship_package

WORD = re.compile(r"[^\W_]+")
#: Signs that close a quotation, each with those that may have opened it. All of them can open one in some language.
QUOTES = {'"': '"“”„', "'": "'‘", "“": "„“", "”": "“„”", "„": "", "«": "»", "»": "«»", "‘": "‚‘", "’": "‘‚’", "‚": "", "‹": "›", "›": "‹›"}
#: Quotation marks, and the empty lines between paragraphs.
MARK = re.compile(rf"[{''.join(QUOTES)}]|\n\s*\n")
#: Words that report what others say (English, German, French, Spanish).
REPORTING = frozenset("said says called calls quote quoted wrote term word sagte nannte zitat wort dit appelle citation mot dijo llama cita palabra".split())
#: Words on either side of a match that belong to its context.
WINDOW = 12


def quotations(text: str) -> tuple[list[int], list[int]]:
    """Where quoted passages of a lower-case text start, in order, and how far those up to each of them reach.

    A passage ends in its paragraph. One that is not closed counts, up to there, if a reporting word is among the
    4 words before it. Marks within words are apostrophes.
    """
    spans: list[tuple[int, int]] = []
    opened: dict[str, int] = {}

    def end_paragraph(at: int) -> None:
        spans.extend((start, at) for start in opened.values() if not REPORTING.isdisjoint(WORD.findall(text[max(0, start - 100) : start])[-4:]))
        opened.clear()

    for m in MARK.finditer(text):
        sign, at = m[0], m.start()
        if sign not in QUOTES:
            end_paragraph(at)
            continue
        before, after = text[at - 1 : at] or " ", text[at + 1 : at + 2] or " "
        if before.isalnum() and after.isalnum():
            continue
        opens = not before.isalnum() and not after.isspace() and (before.isspace() or after.isalnum())
        closes = not before.isspace() and not after.isalnum()
        partner = next((o for o in QUOTES[sign] if o in opened), None)
        if partner and (closes or not opens):
            spans.append((opened.pop(partner), at))
        elif not before.isalnum() and (opens or not closes):
            opened[sign] = at
    end_paragraph(len(text))
    spans.sort()
    return [start for start, _ in spans], list(accumulate((end for _, end in spans), max))


class FuzzyLexicon:
    """Finds the lexicon entry that a word is, or begins with, within an edit distance that grows with the entry.

    Entries of up to 4 letters must match exactly, longer ones may have one wrong, missing or added letter.
    An entry that ends with ``*`` matches all words that begin with it.
    """

    def __init__(self, entries: list[str]):
        self.nodes: list[dict[str, int]] = [{}]
        self.ends: dict[int, str] = {}
        self.edits = [0]  # the edits that some entry below each node allows
        for e in entries:
            node, allowed = 0, int(len(e.rstrip("*")) > 4)
            self.edits[0] = max(self.edits[0], allowed)
            for c in e.rstrip("*"):
                if c not in self.nodes[node]:
                    self.nodes[node][c] = len(self.nodes)
                    self.nodes.append({})
                    self.edits.append(0)
                node = self.nodes[node][c]
                self.edits[node] = max(self.edits[node], allowed)
            self.ends[node] = e
        self.known: dict[tuple, int] = {}
        self.states: list[tuple] = []
        self.moves: list[dict[str, int]] = []
        self.accepts: list[tuple[int, str] | None] = []
        self.whole: list[tuple[int, str] | None] = []
        self.first = self._state({0: 0})

    def _state(self, places: dict[int, int]) -> int:
        """The number of the state with these trie nodes, each with its least edits; -1 if there are none."""
        todo = list(places.items())
        for node, edits in todo:  # a letter of the entry may be missing in the word
            for child in self.nodes[node].values():
                if edits < self.edits[child] and edits + 1 < places.get(child, 9):
                    places[child] = edits + 1
                    todo.append((child, edits + 1))
        key = tuple(sorted(places.items()))
        if not key:
            return -1
        if key not in self.known:
            self.known[key] = len(self.states)
            self.states.append(key)
            self.moves.append({})
            ends = [(edits, self.ends[node]) for node, edits in key if node in self.ends and edits <= (len(self.ends[node].rstrip("*")) > 4)]
            self.accepts.append(min((e for e in ends if e[1].endswith("*")), default=None))
            self.whole.append(min(ends, default=None))
        return self.known[key]

    def _move(self, state: int, letter: str) -> int:
        places: dict[int, int] = {}
        for node, edits in self.states[state]:
            if edits < self.edits[node]:  # the word has one letter more
                places[node] = min(places.get(node, 9), edits + 1)
            for c, child in self.nodes[node].items():
                cost = edits + (c != letter)
                if cost <= self.edits[child]:
                    places[child] = min(places.get(child, 9), cost)
        self.moves[state][letter] = after = self._state(places)
        return after

    def find(self, word: str) -> tuple[str, int] | None:
        """(entry, edits) of the best match of a lower-case word, or None."""
        state, best = self.first, None
        for c in word:
            after = self.moves[state].get(c)
            state = self._move(state, c) if after is None else after
            if state < 0:
                break
            if (a := self.accepts[state]) and (best is None or a < best):
                best = a
        else:
            if (a := self.whole[state]) and (best is None or a < best):
                best = a
        return best and (best[1], best[0])


@dataclass
class ToxicityModel:
    """Weights of (entry, edits) pairs, and the logistic curve over what they sum to."""

    weights: dict[tuple[str, int], float]
    slope: list[float] = field(default_factory=lambda: [1.0, 0.5])
    intercept: float = -3.0

    def __post_init__(self):
        self.lexicon = FuzzyLexicon(sorted({e for e, _ in self.weights}))
        self.cache: dict[str, tuple[str, int] | None] = {}

    def matches(self, words: list[str]) -> dict[str, tuple[str, int]]:
        """The words that match an entry."""
        if len(self.cache) > 100_000:
            self.cache.clear()
        found = {}
        for w in set(words):
            if w not in self.cache:
                self.cache[w] = self.lexicon.find(w)
            if self.cache[w]:
                found[w] = self.cache[w]
        return found

    def evidence(self, text: str | None) -> tuple[float, float]:
        """(evidence of the worst passage, evidence of the whole text, growing ever slower).

        A match counts a quarter if it stands in a quoted passage or after a reporting word: it is then more
        likely mentioned than meant. Matches close to each other add up.
        """
        lower = (text or "").lower()
        hits = self.matches(WORD.findall(lower))
        if not hits:
            return 0.0, 0.0
        places, values = [], []
        before: list[str] = []
        starts, reach = quotations(lower)
        for at, m in enumerate(WORD.finditer(lower)):
            word = m[0]
            if word in hits:
                value = self.weights.get(hits[word], 0.0)
                passage = bisect_right(starts, m.start()) - 1
                if passage >= 0 and reach[passage] > m.start() or not REPORTING.isdisjoint(before[-4:]):
                    value /= 4
                places.append(at)
                values.append(value)
            before = [*before[-3:], word]
        sums = np.concatenate([[0.0], np.cumsum(values)])
        ends = np.searchsorted(places, np.array(places) + WINDOW, side="right")
        return float((sums[ends] - sums[:-1]).max()), float(np.log1p(max(0.0, sums[-1])))

    def score(self, text: str | None) -> float:
        """How likely the text is toxic, from 0 to 1."""
        z = self.intercept + float(np.dot(self.slope, self.evidence(text)))
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def _lexicon(sample: DataFrame, toxic: int, clean: int, most: int) -> list[str]:
    """Words, and beginnings of at least 4 letters, that stand mostly in toxic texts."""

    def count(label: int, among: frozenset[str] | None = None) -> DataFrame:
        """In how many of the label's texts each entry stands; only entries of ``among`` if it is given."""

        def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for b in batches:
                counts: Counter = Counter()
                for text in b["text"]:
                    words = set(WORD.findall((text or "").lower()))
                    entries = {w for w in words if len(w) > 2} | {f"{w[:n]}*" for w in words for n in range(4, min(len(w), 10))}
                    counts.update(entries if among is None else entries & among)
                yield pd.DataFrame(counts.items(), columns=["entry", "n"])

        return sample.where(F.col("toxic") == label).mapInPandas(parts, "entry string, n long").groupBy("entry").agg(F.sum("n").alias("n"))

    # the sample bounds both tables
    often = {r["entry"]: r["n"] for r in count(1).where(F.col("n") >= max(4, toxic // 400)).collect()}
    other = {r["entry"]: r["n"] for r in count(0, frozenset(often)).collect()}
    ratio = {e: float(np.log((n + 0.5) / (toxic + 1)) - np.log((other.get(e, 0) + 0.5) / (clean + 1))) for e, n in often.items()}
    best = sorted((e for e in often if ratio[e] > 3), key=lambda e: (-ratio[e] * often[e] ** 0.5, e))[:most]
    found: list[str] = []
    for e in best:  # the strongest first; what a beginning covers adds nothing
        if not any(e[:n] + "*" in found for n in range(4, len(e.rstrip("*")) + 1)):
            found.append(e)
    return found


def learn_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, most_entries: int = 2_000) -> ToxicityModel:
    """A model from documents (doc_id, text) and labels (doc_id, toxic 0 or 1); other labels have no effect.

    It learns from at most ``most_rows`` labels, those that come first by a hash of their id, and keeps at most
    ``most_entries`` lexicon entries. Each entry is weighed once as spelled and once with an error, so that a
    misspelling which is common in clean texts does not count. Without rows of both labels every score is low.
    """
    # imported here because Python workers load this module too, and have no use for these
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector

    ship_package(docs.sparkSession)
    known = first_by_hash(labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")), "doc_id", most_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    # copies of one text would make its rare words look common; the label of the smallest id holds for all of them
    first = F.min(F.struct("doc_id", "toxic")).alias("first")
    sample = materialize(rows.groupBy("text").agg(first).select("first.*", "text")).repartition(32)
    total = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(total) < 2:
        return ToxicityModel({})
    draft = ToxicityModel(dict.fromkeys([(e, 0) for e in _lexicon(sample, total[1], total[0], most_entries)], 1.0))

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            hits = [(*h, label) for text, label in zip(b["text"], b["toxic"]) for h in set(draft.matches(WORD.findall((text or "").lower())).values())]
            yield pd.DataFrame(hits, columns=["entry", "edits", "toxic"])

    counts = sample.mapInPandas(found, "entry string, edits int, toxic int").groupBy("entry", "edits").agg(F.sum("toxic").alias("p"), F.sum(1 - F.col("toxic")).alias("n")).collect()
    weights = {(r["entry"], r["edits"]): float(np.log((r["p"] + 0.5) / (total[1] + 1)) - np.log((r["n"] + 0.5) / (total[0] + 1))) for r in counts}
    exact = {e: w for (e, edits), w in weights.items() if not edits}
    # an error that the sample does not show counts a little less than the right spelling
    model = ToxicityModel({(e, 1): 0.7 * w for e, w in exact.items()} | {k: max(0.0, w) for k, w in weights.items()})

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"x": [list(model.evidence(t)) for t in b["text"]], "label": b["toxic"].astype(float)})

    points = sample.mapInPandas(measured, "x array<double>, label double").select(array_to_vector("x").alias("features"), "label").cache()
    fit = LogisticRegression(regParam=0.001, maxIter=50).fit(points)
    points.unpersist()
    return ToxicityModel(model.weights, [max(0.0, float(c)) for c in fit.coefficients], float(fit.intercept))


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """All input columns and ``score``, or another ``column``: how likely the whole text is toxic (0 to 1).

    Null and empty texts and texts without any match get the model's base rate. Repeated rows stay. An input
    column of that name is replaced.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return docs.withColumn(column, score("text"))
