"""Language identification by piece probabilities, summed over all ways to cut a word into pieces."""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, Window, functions as F

from txnrisk.session import materialize, ship_package

#: Letters, and number signs such as ½ that are no digits.
LETTERS = re.compile(r"[^\W\d_]+")
#: Longer words are scored one by one, so that the tables of one batch stay small; they have no part in learning.
LONGEST = 24


def public_pieces(path: str | None = None, longest: int = 8) -> list[str]:
    """The lower-case letter pieces of a sentencepiece vocabulary; by default of piece_bpe_32k.model in TOKENIZER_DIR."""
    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = {model.id_to_piece(i).replace("▁", "").lower() for i in range(model.get_piece_size())}
    return sorted(p for p in found if p.isalpha() and len(p) <= longest)


def text_words(text: str | None) -> list[str]:
    """Lower-case runs of letters."""
    found = LETTERS.findall((text or "").lower())
    if all(map(str.isalpha, found)):
        return found
    return [w for run in found for w in "".join(c if c.isalpha() else " " for c in run).split()]


class PieceModel:
    """For each language the probability of every piece; an unlisted letter has the probability ``rare``."""

    def __init__(self, pieces: list[str], languages: list[str], chances: np.ndarray, rare: float = 1e-7):
        self.pieces, self.languages, self.rare = pieces, languages, rare
        self.number = {p: i for i, p in enumerate(pieces)}
        self.longest = max(map(len, pieces), default=1)
        #: One row per piece, one column per language; the last two rows: an unlisted letter, and no piece.
        self.chances = np.vstack([np.maximum(chances, rare * 1e-3), np.full((1, len(languages)), rare), np.zeros((1, len(languages)))])
        self.cache: dict[str, int] = {}
        self.scores = np.zeros((0, len(languages)))

    def _cuts(self, words: list[str]) -> np.ndarray:
        """The piece number for (word, end, length - 1)."""
        size = max(map(len, words))
        none, letter = len(self.pieces) + 1, len(self.pieces)
        found = np.full((len(words), size + 1, self.longest), none, dtype=np.int32)
        get = self.number.get
        for i, w in enumerate(words):
            for end in range(1, len(w) + 1):
                found[i, end, 0] = get(w[end - 1], letter)
                for n in range(2, min(end, self.longest) + 1):
                    if (p := get(w[end - n : end])) is not None:
                        found[i, end, n - 1] = p
        return found

    def forward(self, words: list[str], cuts: np.ndarray | None = None) -> np.ndarray:
        """(word, letters read, language): the chance of a word's beginning, summed over all its segmentations."""
        cuts = self._cuts(words) if cuts is None else cuts
        sums = np.zeros((len(words), cuts.shape[1], len(self.languages)))
        sums[:, 0] = 1
        for end in range(1, cuts.shape[1]):
            for n in range(1, min(end, self.longest) + 1):
                sums[:, end] += sums[:, end - n] * self.chances[cuts[:, end, n - 1]]
        return sums

    def expected(self, words: list[str], counts: np.ndarray) -> np.ndarray:
        """How often each piece is used in the words, by the chances of their segmentations; counts: (word, language)."""
        cuts, size = self._cuts(words), np.array([len(w) for w in words])
        ahead = self.forward(words, cuts)
        behind = np.zeros_like(ahead)
        behind[np.arange(len(words)), size] = 1
        for start in range(cuts.shape[1] - 2, -1, -1):
            for n in range(1, min(cuts.shape[1] - 1 - start, self.longest) + 1):
                behind[:, start] += behind[:, start + n] * self.chances[cuts[:, start + n, n - 1]]
        scale = counts / np.maximum(ahead[np.arange(len(words)), size], 1e-300)
        used = np.zeros_like(self.chances)
        for end in range(1, cuts.shape[1]):
            for n in range(1, min(end, self.longest) + 1):
                at = cuts[:, end, n - 1]
                np.add.at(used, at, ahead[:, end - n] * self.chances[at] * behind[:, end] * scale)
        return used[: len(self.pieces)]

    def long_word_score(self, word: str) -> np.ndarray:
        """The log chance of a word of any length by language, over all its segmentations.

        Only the sums for the last few letters are kept, and they are scaled up again before they get too small.
        """
        sums, log = [np.ones(len(self.languages))], np.zeros(len(self.languages))
        for end in range(1, len(word) + 1):
            now = sums[-1] * self.chances[self.number.get(word[end - 1], len(self.pieces))]
            for n in range(2, min(end, self.longest) + 1):
                if (p := self.number.get(word[end - n : end])) is not None:
                    now = now + sums[-n] * self.chances[p]
            sums = [*sums[-self.longest :], now]
            if end % 8 == 0:
                log, sums = log + np.log(now), [x / now for x in sums]
        return log + np.log(sums[-1])

    def word_scores(self, words: list[str]) -> np.ndarray:
        """The log chance of each distinct word by language; words met before are looked up."""
        new = [w for w in words if w not in self.cache]
        if new:
            if len(self.cache) > 400_000:
                self.cache, self.scores, new = {}, self.scores[:0], words
            found = []
            new = sorted(new, key=len)  # words of like length share a table
            short = sum(len(w) <= LONGEST for w in new)
            for i in range(0, short, 4_000):
                part = new[i : min(i + 4_000, short)]
                found.append(np.log(np.maximum(self.forward(part)[np.arange(len(part)), [len(w) for w in part]], 1e-300)))
            found += [self.long_word_score(w)[None] for w in new[short:]]
            self.cache.update(zip(new, range(len(self.scores), len(self.scores) + len(new))))
            self.scores = np.concatenate([self.scores, *found])
        return self.scores[[self.cache[w] for w in words]]

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The likeliest language of each text and its share of the chance; ``und`` and 0 for texts without letters."""
        counts = [Counter(text_words(t)) for t in texts]
        words = list(set().union(*counts)) if counts else []
        place, scores = dict(zip(words, range(len(words)))), self.word_scores(words) if words else None
        names, shares = [], []
        for c in counts:
            if not c or not self.languages:
                names.append("und")
                shares.append(0.0)
                continue
            sums = np.array(list(c.values()), dtype=float) @ scores[[place[w] for w in c]]
            chance = np.exp(sums - sums.max())
            names.append(self.languages[int(sums.argmax())])
            shares.append(float(1 / chance.sum()))
        return names, shares


def first_of_each(known: DataFrame, most_rows: int) -> DataFrame:
    """The ids of at most ``most_rows`` rows (doc_id, lang): an equal share per language, chosen by a hash of the id.

    Rows far behind the last wanted hash are left out first, so no task gathers more than a few of these shares.
    """
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    share, place = max(1, most_rows // max(1, len(sizes))), F.xxhash64("doc_id")
    # a language with few rows keeps them all
    ends = [(lang, min(2**63 - 1, int(-(2**63) + 2**64 * (1.2 * share + 100) / n))) for lang, n in sizes.items()]
    near = known.join(F.broadcast(known.sparkSession.createDataFrame(ends, "lang string, end long")), "lang").where(place <= F.col("end"))
    order = Window.partitionBy("lang").orderBy(place, "doc_id")
    return near.withColumn("n", F.row_number().over(order)).where(F.col("n") <= share).select("doc_id")


def learn_languages(labelled: DataFrame, pieces: list[str], most_rows: int = 4_000, rounds: int = 3) -> PieceModel:
    """Piece probabilities from rows (doc_id, text, lang); rows without a language have no effect.

    It learns from at most ``most_rows`` rows, about as many of each language: those that come first by a hash of
    their id. Words above LONGEST letters are left out. The probabilities start equal and are re-estimated ``rounds`` times from how often each piece is used over all segmentations
    of the sample's words. Spark sums the words by language and spreads each round over them.
    """
    ship_package(labelled.sparkSession)
    known = labelled.where("lang is not null").select("doc_id", "text", "lang")
    first = first_of_each(known.select("doc_id", "lang"), most_rows)
    sample = known.join(F.broadcast(first), "doc_id", "left_semi")

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            sums: dict[str, Counter] = {}
            for text, lang in zip(b["text"], b["lang"]):
                sums.setdefault(lang, Counter()).update(w for w in text_words(text) if len(w) <= LONGEST)
            yield pd.DataFrame([(lang, w, n) for lang, c in sums.items() for w, n in c.items()], columns=["lang", "word", "n"])

    spread = sample.repartition(32).mapInPandas(words, "lang string, word string, n long")
    counted = materialize(spread.groupBy("lang", "word").agg(F.sum("n").alias("n")))
    languages = sorted(r["lang"] for r in counted.select("lang").distinct().collect())
    model = PieceModel(pieces, languages, np.full((len(pieces), len(languages)), 1 / max(1, len(pieces))))

    for _ in range(rounds if languages else 0):

        def use(batches: Iterator[pd.DataFrame], model: PieceModel = model) -> Iterator[pd.DataFrame]:
            total = np.zeros((len(model.pieces), len(model.languages)))
            for b in batches:
                column = b["lang"].map({x: i for i, x in enumerate(model.languages)}).to_numpy()
                for i in range(0, len(b), 4_000):
                    counts = np.zeros((len(b[i : i + 4_000]), len(model.languages)))
                    counts[np.arange(len(counts)), column[i : i + 4_000]] = b["n"][i : i + 4_000]
                    total += model.expected(b["word"][i : i + 4_000].tolist(), counts)
            piece, lang = np.nonzero(total)
            yield pd.DataFrame({"piece": piece, "lang": lang, "n": total[piece, lang]})

        used = counted.repartition(16).mapInPandas(use, "piece int, lang int, n double").groupBy("piece", "lang").agg(F.sum("n").alias("n")).toPandas()
        sums = np.zeros((len(pieces), len(languages)))
        sums[used["piece"], used["lang"]] = used["n"]
        model = PieceModel(pieces, languages, (sums + 0.01) / (sums + 0.01).sum(axis=0))
    return model


def identify_language(docs: DataFrame, model: PieceModel) -> DataFrame:
    """All input columns, ``lang_pred`` and ``score`` (0 to 1), from the whole text.

    Null texts and texts without a letter are ``und`` with score 0. Repeated rows stay. Input columns named
    like an added one are replaced.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        parts = [model.predict(texts[i : i + 200].tolist()) for i in range(0, len(texts), 200)]
        return pd.DataFrame({"lang_pred": [x for names, _ in parts for x in names], "score": [x for _, shares in parts for x in shares]})

    return docs.withColumn("_found", predict("text")).withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found")
