"""Quality rules: an ordered list of readable conditions, learned from labelled documents.

Sequential covering: grow a conjunction of thresholds on one part of the examples until it covers poor
documents only, prune it on the other part, set aside what it covers, and go on with the rest.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from txnrisk.llm.frames import first_by_hash
from txnrisk.session import ship_package

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_upper long, n_marks long, n_lines long, n_distinct long"
#: What conditions may test; each is a share or a mean, so that a text's length alone decides little.
MEASURES = {
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "upper_case_share": "n_upper / greatest(word_chars, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "distinct_word_share": "n_distinct / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
}


def text_counts(text: str | None) -> tuple[int, ...]:
    """The counts named in ``COUNTS`` for a whole text; null is an empty text. Words end at ASCII white space."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    size = len(words)
    triples = list(zip(words, words[1:], words[2:]))
    seen = Counter(triples)
    repeated, covered = 0, 0  # words in repeated windows, and the end of the last such window
    if len(seen) < len(triples):
        for i, t in enumerate(triples):
            if seen[t] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    lines = [x for x in text.split("\n") if x.strip(" \t\n\r\x0b\x0c")]
    without = lambda signs: len(raw) - len(raw.translate(None, signs))
    chars, upper = len(text) - without(b" \t\n\r\x0b\x0c"), without(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    return size, chars, without(b"#*$%&|<>"), len(lines) - len(set(lines)), repeated, upper, without(b"!?"), len(lines), len(set(words))


def with_counts(docs: DataFrame) -> DataFrame:
    """All input columns and the counts of each text. Input columns named like a count are replaced."""
    ship_package(docs.sparkSession)
    names = [c.split()[0] for c in COUNTS.split(", ")]

    @F.pandas_udf(COUNTS)
    def count(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_counts(t) for t in texts], columns=names, dtype="int64")

    return docs.withColumn("_counts", count("text")).withColumns({n: F.col(f"_counts.{n}") for n in names}).drop("_counts")


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    limit: float

    def covers(self, rows: pd.DataFrame) -> np.ndarray:
        values = rows[self.measure].to_numpy()
        return values > self.limit if self.above else values <= self.limit

    def __str__(self) -> str:
        return f"({MEASURES[self.measure]}) {'>' if self.above else '<='} {self.limit!r}D"


def _covered(rule: list[Condition], rows: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([c.covers(rows) for c in rule]) if rule else np.ones(len(rows), dtype=bool)


def _grow(rows: pd.DataFrame, thresholds: dict[str, np.ndarray]) -> list[Condition]:
    """Adds the condition with the largest information gain until only poor documents are covered."""
    rule: list[Condition] = []
    while len(rule) < 4:
        poor = rows["poor"].to_numpy()
        p, n = poor.sum(), (~poor).sum()
        if not p or not n:
            break
        best, gain = None, 0.0
        for measure, limits in thresholds.items():
            values = rows[measure].to_numpy()
            order = np.argsort(values, kind="stable")
            at = np.searchsorted(values[order], limits, side="right")
            low_p, low_n = np.append(0, np.cumsum(poor[order]))[at], np.append(0, np.cumsum(~poor[order]))[at]
            for above, ps, ns in ((False, low_p, low_n), (True, p - low_p, n - low_n)):
                gains = ps * (np.log2((ps + 0.01) / (ps + ns + 0.02)) - np.log2(p / (p + n)))
                if gains.size and gains.max() > gain + 1e-9:
                    gain, best = gains.max(), Condition(measure, above, float(limits[gains.argmax()]))
        if best is None:
            break
        rule.append(best)
        rows = rows[best.covers(rows)]
    return rule


def learn_rules(rows: pd.DataFrame, precision: float = 0.9, most_rules: int = 12) -> list[list[Condition]]:
    """Conjunctions that pick out poor documents, in the order in which they were found.

    ``rows`` has the measures and the column ``poor``. Two thirds of the rows grow a rule and the others prune it.
    Covering ends when a rule covers too few rows or is right less often than ``precision`` on the pruning rows.
    """
    thresholds = {m: np.unique(np.quantile(rows[m], np.linspace(0, 1, 65))) for m in MEASURES} if len(rows) else {}
    part = np.arange(len(rows)) % 3 == 2
    rules: list[list[Condition]] = []
    while len(rules) < most_rules:
        grow, prune = rows[~part], rows[part]
        rule = _grow(grow, thresholds)

        def worth(r: list[Condition]) -> float:
            hit = prune["poor"].to_numpy()[_covered(r, prune)]
            return (2 * hit.sum() - len(hit)) / (len(hit) + 1)

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        hit = prune["poor"].to_numpy()[_covered(rule, prune)]
        if not rule or len(hit) < 3 or hit.mean() < precision:
            break
        rules.append(rule)
        rest = ~_covered(rule, rows)
        rows, part = rows[rest], part[rest]
    return rules


def learn_quality_rules(labelled: DataFrame, most_rows: int = 20_000, **options) -> list[list[Condition]]:
    """Rules from counted rows (see ``with_counts``) with a column ``quality``, 1 for good and 0 for poor.

    It learns from at most ``most_rows`` rows, those that come first by a hash of their id; rows without a
    label have no effect. Without poor examples there are no rules.
    """
    known = first_by_hash(labelled.where("quality in (0, 1)"), "doc_id", most_rows)
    rows = known.select(*[F.expr(e).alias(m) for m, e in MEASURES.items()], (F.col("quality") == 0).alias("poor")).toPandas()
    return learn_rules(rows, **options)


def verdict(rules: list[list[Condition]]) -> Column:
    """The rules as one ordered Spark condition over the counts: false for the first rule that holds, else true."""
    cases = " ".join(f"WHEN {' AND '.join(map(str, r))} THEN false" for r in rules)
    return F.expr(f"CASE {cases} ELSE true END" if rules else "true")
