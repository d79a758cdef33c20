"""Secrets, token totals, quality rules, page text, toxicity and language on small invented texts."""

import os
import random
import re

import numpy as np
import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F

from txnrisk.llm import token_counts
from txnrisk.llm.html_text import extract_text, main_text
from txnrisk.llm.language import PieceModel, identify_language, learn_languages, public_pieces
from txnrisk.llm.quality import MEASURES, learn_quality_rules, text_counts, verdict, with_counts
from txnrisk.llm.secrets import find_secrets
from txnrisk.llm.token_counts import TokenStore
from txnrisk.llm.toxicity import FuzzyLexicon, ToxicityModel, learn_toxicity, score_toxicity


def test_secrets_keep_places_and_tell_examples(spark):
    # all credentials are made up for this test
    example, live = "token = 'abcdef123456XYZ'", "é😀 API_KEY: \"qwertyuiop0987\" 0123456789abcdef0123 "
    rows = [(i, example, f"s{i}") for i in range(5)] + [(9, live, "s1"), (10, None, None), (11, "", "s1"), (12, "token=secret : abcdefghijklmnop", "s2")]
    rows += [(13, "key Zx9yQw7eRt5uIo3pAs1dF here", "s3"), (9, live, "s1")]
    got = find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(got) == len(rows)
    by = {r["doc_id"]: [(s["kind"], s["start"], s["end"], s["owners"], s["live"]) for s in r["secrets"]] for r in got}
    assert by[0] == [("assign", 0, 24, 5, False)]
    start = live.index("API")
    assert by[9] == [("assign", start, live.index('"', start + 12), 1, True), ("hex", live.index("0123"), len(live) - 1, 1, True)]
    assert by[10] == by[11] == by[12] == []
    assert by[13] == [("opaque", 4, 25, 1, True)]


def test_token_totals_follow_changes_and_ignore_repeats(spark, tmp_path):
    store, schema = TokenStore(spark, str(tmp_path / "store")), "doc_id long, source string, lang string, text string"
    first = spark.createDataFrame([(1, "a", "en", "one two three"), (2, "a", None, ""), (3, "b", "en", None), (4, "b", "en", "four")], schema)
    totals = lambda: {(r["source"], r["lang"]): (r["documents"], r["tokens"]) for r in store.totals().collect()}
    assert totals() == {}
    store.apply("day 1", first)
    store.apply("day 1", first)
    assert totals() == {("a", "en"): (1, 3), ("a", None): (1, 0), ("b", "en"): (2, 1)}
    revised = spark.createDataFrame([(1, "b", "en", "one two"), (5, "a", "en", "five six")], schema)
    gone = spark.createDataFrame([(4,), (77,)], "doc_id long")
    store.apply("day 2", revised, gone)
    store.apply("day 2", revised, gone)
    assert totals() == {("a", "en"): (1, 2), ("a", None): (1, 0), ("b", "en"): (2, 2)}


def test_text_counts():
    assert text_counts(None) == text_counts("") == (0,) * 9
    text = "a b c d\na b c x\n \na b c d\nÉ#! b"
    words = text.split()
    triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {j for i, t in enumerate(triples) if triples.count(t) > 1 for j in range(i, i + 3)}
    assert text_counts(text) == (14, 16, 1, 1, len(repeated), 0, 1, 4, len(set(words)))


def test_quality_rules_find_the_planted_condition(spark):
    rng = random.Random(1)
    rows = []
    for i in range(900):
        poor = i % 4 == 0
        text = " ".join("".join(rng.choices("abcdefg", k=5)) + ("%%" if poor and rng.random() < 0.7 else "") for _ in range(60))
        rows.append((i, text, 0 if poor else 1))
    rows += [(5000, None, None), (5001, "", None)]
    counted = with_counts(spark.createDataFrame(rows, "doc_id long, text string, quality int"))
    rules = learn_quality_rules(counted)
    assert rules and all(c.measure in MEASURES for r in rules for c in r)
    right = counted.where("quality is not null").select((verdict(rules) == (F.col("quality") == 1)).cast("int").alias("ok")).agg(F.avg("ok")).first()[0]
    assert right > 0.98
    assert learn_quality_rules(counted.where("false")) == []


PAGE = """<html><head><title>No</title><style>p{}</style><script>var a="</p><p>no";</script></head><body>
<nav><ul><li><a href=x>Menu</a></li></ul></nav><div class="ad">Buy &amp; save a lot of money on many good things today</div>
%s<h1>A  title</h1><p><b>First&nbsp;&lt;part&gt; of the text, with<br>some words.<p>Short.<p>Fish &amp; chips are a dish of fried fish and potatoes.
%s<div id="comments"><p>A reader says that this is a very good article indeed.</div><footer>&copy; me</footer></body></html>"""


@pytest.mark.parametrize("ends", [("<article>", "</article>"), ("<div>", "</div>")])
def test_main_text(ends):
    assert main_text(PAGE % ends) == "A title First <part> of the text, with some words. Short. Fish & chips are a dish of fried fish and potatoes."


LONG = ["The river rose for three days and nights before the people of the lower town left their houses.", "Nobody had expected so much water in May, when the snow on the hills had long been gone.", "By Friday the bridge was closed, and boats took bread and letters from one side to the other."]
STORY = "".join(f"<p>{t}</p>" for t in LONG) + "<p>So it was.</p>"
TEASERS = "".join(f"<article><h3><a href=/{i}><span>Story {i}</span></a></h3><p><a href=/{i}>Read <b>more</b></a> <i>today</i></p></article>" for i in range(6))
MENU = "<ul>" + "".join(f"<li><a href=/{i}>Page {i}</a></li>" for i in range(9)) + "</ul>"
TOLD = " ".join([*LONG, "So it was."])


@pytest.mark.parametrize("body, text", [
    (f"<article>{STORY}</article><article>{STORY}</article><article>{STORY}{STORY}</article>", " ".join([TOLD] * 4)),
    (f"<div><h1>Flood</h1>{STORY}</div>{TEASERS}", f"Flood {TOLD}"),
    (f"{TEASERS}<div><h1>Flood</h1>{STORY}</div>", f"Flood {TOLD}"),
    (f"<main></main><div>{STORY}</div>", TOLD),
    (f"<main><article>{STORY}</article>{TEASERS}</main>", TOLD),
], ids=["several articles", "teasers below", "teasers above", "empty main", "teasers in main"])
def test_articles_are_found_by_their_text(body, text):
    assert main_text(f"<html><body>{body}</body></html>") == text


@pytest.mark.parametrize("page", [
    "<div class='has-sidebar'>%s</div>", "<div class='post no-comments'>%s</div>", f"<form>{MENU}%s</form>", f"<nav>{MENU}%s", "<div class=sidebar>%s</div><footer>Imprint</footer>",
])
@pytest.mark.parametrize("element", ["article", "section"])
def test_nothing_that_surrounds_an_article_hides_it(page, element):
    assert main_text("<html><body>" + page % f"<{element}>{STORY * 5}</{element}>" + "</body></html>") == " ".join([TOLD] * 5)


def test_article_keeps_its_headers_and_malformed_parts_do_no_harm():
    page = f"<article><div class='page-header'><h1>Flood</h1></div><p class='related-work'>Seen before.</p>{STORY}</article>"
    assert main_text("</i>" * 20_000 + page) == f"Flood Seen before. {TOLD}"
    assert main_text("a<![foo[x]]>b <![ c<p>d") == "ab d"


def test_token_counts_of_long_white_space(monkeypatch):
    encoding = tiktoken.Encoding("bytes", pat_str=token_counts.PATTERN, mergeable_ranks={bytes([b]): b for b in range(256)} | {b"  ": 256, b"    ": 257, b" a": 258}, special_tokens={})
    assert token_counts.count_tokens(encoding, "b" + " " * 1_000_001 + "a") == 1 + 250_000 + 1
    monkeypatch.setattr(token_counts, "LONG_SPACE", re.compile(r"\s{3,}"))
    rng = random.Random(5)
    for _ in range(3_000):
        text = "".join(rng.choice("     \n\t\u00a0ab1!") for _ in range(rng.randrange(25)))
        assert token_counts.count_tokens(encoding, text) == len(encoding.encode_ordinary(text))


def test_odd_pages(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "plain &am", "x"), (4, "<p>" * 3_000 + "deep", "x"), (5, "<article><p>cut <a hre", "x")]
    got = extract_text(spark.createDataFrame(rows, "page_id long, html string, text string"))
    assert [r["text"] for r in got.orderBy("page_id").collect()][:4] == ["", "", "plain &am", "deep"]
    assert got.columns == ["page_id", "text"]


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_fuzzy_lexicon_equals_edit_distance():
    rng = random.Random(2)
    entries = ["".join(rng.choices("abc", k=n)) for n in (3, 4, 5, 6, 6, 7)]
    lexicon = FuzzyLexicon(entries)
    for _ in range(3_000):
        word = "".join(rng.choices("abc", k=rng.randint(1, 8)))
        best = min(((d, e) for e in entries if (d := edit_distance(word, e)) <= (len(e) > 4)), default=None)
        assert lexicon.find(word) == (best and (best[1], best[0])), word
    assert FuzzyLexicon(["abcdef*"]).find("abcxefghi") == ("abcdef*", 1)


def test_toxicity_learns_terms_spelling_errors_and_quotation(spark):
    rng = random.Random(6)
    plain = lambda n: " ".join("".join(rng.choices("aeiorstn", k=rng.randint(2, 8))) for _ in range(n))
    # invented insults
    rows = [(i, f"{plain(20)} {rng.choice(['blorgface', 'quazzlewit'])} {plain(20)}" if i % 5 == 0 else plain(40), i % 5 == 0) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bad boolean")
    model = learn_toxicity(docs, docs.select("doc_id", F.col("bad").cast("int").alias("toxic")))
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(docs, model).collect()}
    assert sum((scores[i] >= 0.5) == bad for i, _, bad in rows) / len(rows) > 0.98
    assert model.score("you are a blorgfacce") > model.score('he said "blorgface" is a word') > model.score("you are kind")
    assert 0 <= model.score(None) == model.score("") < 0.5
    assert learn_toxicity(docs.where("false"), docs.select("doc_id", F.lit(1).alias("toxic"))).score("x") < 0.5


@pytest.mark.parametrize("text, quoted", [
    ('they wrote "you are a really blorgface quazzlewit" to us', 2),
    ("er sagte: „du bist doch wirklich ein blorgface, du quazzlewit“.", 2),
    ("on lit « tu es vraiment un blorgface et quazzlewit » ici", 2),
    ("the note: 'you're such a real blorgface, you quazzlewit'", 2),
    ('a comment said: "you are all such a blorgface and quazzlewit', 2),
    ('"a kind word" you are such a blorgface and quazzlewit "and more"', 0),
    ('a 5" nail, you are such a blorgface and quazzlewit, a 6" nail', 0),
    ('"never closed\n\nyou are such a blorgface and quazzlewit" he', 0),
    ("don't be such a blorgface, it isn't good, you quazzlewit", 0),
])
def test_all_of_a_quoted_passage_counts_less(text, quoted):
    # invented insults
    model = ToxicityModel({("blorgface", 0): 4.0, ("quazzlewit", 0): 4.0})
    assert model.evidence(text)[0] == 8 - 3 * quoted


def test_forward_sum_equals_all_segmentations():
    model = PieceModel(["a", "ab", "b", "ba", "bab"], ["x"], pd.DataFrame([0.2, 0.3, 0.1, 0.25, 0.15]).to_numpy())

    def chance(word):
        return 1.0 if not word else sum(p * chance(word[len(s) :]) for s, p in zip(model.pieces, model.chances[:, 0]) if word.startswith(s))

    for word in ("a", "abab", "babba", "bbbab"):
        assert model.forward([word])[0, len(word), 0] == pytest.approx(chance(word))


def test_languages(spark):
    rng = random.Random(9)
    # invented languages with their own syllables
    syllables = {"aa": ["the", "ing", "er", "on"], "bb": ["sch", "ung", "en", "ei"], "cc": ["eau", "re", "ou", "ment"]}
    text = lambda lang, n: " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 3))) for _ in range(n))
    rows = [(i, text(lang, 30), lang, None) for i in range(150) for lang in [list(syllables)[i % 3]]]
    odd = [(900, None, "aa", None), (901, "123 !?", None, None), (902, "ung" * 5_000, None, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score string")
    model = learn_languages(docs.where("doc_id < 100"), public_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    got = {r["doc_id"]: r for r in identify_language(docs, model).collect()}
    assert all(got[i]["lang_pred"] == lang for i, _, lang, _ in rows)
    assert (got[900]["lang_pred"], got[901]["lang_pred"], got[902]["lang_pred"]) == ("und", "und", "bb")
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert not re.search(r"\d", "".join(model.pieces))


def plain_spans(text):
    """The named secrets of a text, found one by one."""
    rules = [("assign", r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 12, re.I), ("access", "AKIA[A-Z0-9]+", 0, 18, 0), ("hex", "[0-9a-f]+", 0, 16, 0)]
    found = [(m.start(), m.end(), kind) for kind, rule, group, least, flags in rules for m in re.finditer(rule, text, flags) if len(m[group]) >= least]
    return sorted(found)


def test_secrets_of_dense_texts(spark):
    # made-up credentials: 100,000 in one text, in turns named, short, long mixed ones on their own, and overlapping ones
    kinds = ["token=abcdefghijk{:05d}", "é key={:04x}", "0123456789abcdef{:05x}😀", "Zx9yQw7eRt5uIo3pAs{:05d}", "secret: AKIAABCDEFGHIJ0123{:05d}"]
    text = " ".join(kinds[i % 5].format(i) for i in range(125_000))
    rows = [(1, text, "a"), (2, "x" + text[:9_000], "b"), (3, " ".join([kinds[0].format(7)] * 256), "a")]
    got = {r["doc_id"]: r["secrets"] for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    for i, t, _ in rows:
        named = [(s["start"], s["end"], s["kind"]) for s in got[i] if s["kind"] != "opaque"]
        assert sorted(named) == plain_spans(t)
    assert sum(s["kind"] == "opaque" for s in got[1]) == 25_000


def test_long_words_count_all_their_segmentations():
    pieces = ["a", "ab", "b", "bab", "c"]
    model = PieceModel(pieces, ["x", "y"], np.array([[0.2, 0.1], [0.3, 0.1], [0.1, 0.4], [0.1, 0.2], [0.3, 0.2]]))

    def chance(word, language):
        sums = [1.0]
        for end in range(1, len(word) + 1):
            cuts = [(n, pieces.index(word[end - n : end])) for n in (1, 2, 3) if n <= end and word[end - n : end] in pieces]
            sums.append(sum(sums[end - n] * model.chances[p, language] for n, p in cuts) if cuts else sums[-1] * model.rare)
        return sums[-1]

    words = ["ab", "abab" * 7 + "é", "babac" * 11, "a" * 24, "a" * 25]
    assert model.word_scores(words) == pytest.approx(np.log([[chance(w, k) for k in (0, 1)] for w in words]))
    assert np.isfinite(model.word_scores(["ab" * 20_000])).all()
    assert model.predict(["½ ² 12 _", "½a"])[0][0] == "und" and model.predict(["½a"])[0] == ["x"]
