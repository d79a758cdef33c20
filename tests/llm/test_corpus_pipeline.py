"""Every stage of the corpus pipeline on a table whose own columns have the names that the stages use."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from txnrisk.llm.frames import first_by_hash

OWN = ["score", "size", "copies", "leaked", "toxicity"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # all texts are made up for this test, the insult too
    rng = random.Random(4)
    words = [f"{a}{b}" for a in "bcdfgklmnprst" for b in ("ado", "ine", "orul", "este")]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    item, copied = text(40), text(80)
    rows = [(i, text(60) + (" you zorgbrain" if i % 6 == 0 else ""), f"s{i % 3}") for i in range(240)]
    rows += [(300, f"{text(30)} {item} {text(30)}", "s0"), (301, copied, "s1"), (302, copied, "s1"), (303, None, None), (304, "", "s2")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns({c: F.concat(F.lit(c), "doc_id") for c in OWN})
    path = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_keep_columns_and_drop_what_they_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows, ids = {r["doc_id"]: r for r in docs.collect()}, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, docs, folder)
        assert got.columns == docs.columns
        kept = got.collect()
        assert all(r == rows[r["doc_id"]] for r in kept), name
        ids[name] = {r["doc_id"] for r in kept}
    toxic = {i for i in range(240) if i % 6 == 0}
    assert ids["toxicity"] == set(rows) - toxic
    assert len({301, 302} & ids["near duplicates"]) == 1 and set(range(240)) <= ids["near duplicates"]
    assert ids["benchmark decontamination"] == set(rows) - {300}
    assert ids["source mix"] <= set(rows)


def test_the_whole_pipeline(spark, folder):
    got = corpus_pipeline.run(spark, folder)
    assert set(got.columns) > {"doc_id", "text"} and got.count() > 0
    assert not {0, 6, 300} & {r["doc_id"] for r in got.select("doc_id").collect()}


@pytest.mark.parametrize("n", [0, 50, 5_000])
def test_first_rows_by_hash(spark, n):
    rows = spark.range(n).withColumnRenamed("id", "doc_id")
    want = [r[0] for r in rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(100).collect()]
    assert [r[0] for r in first_by_hash(rows, "doc_id", 100).collect()] == want
