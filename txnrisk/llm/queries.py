"""Named corpus jobs over a folder of tables; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from txnrisk.llm.decontamination import benchmark_overlaps
from txnrisk.llm.html_text import extract_text
from txnrisk.llm.language import identify_language, learn_languages, public_pieces
from txnrisk.llm.mixing import plan_mix
from txnrisk.llm.quality import learn_quality_rules, verdict, with_counts
from txnrisk.llm.repeats import drop_repeats
from txnrisk.llm.search import search
from txnrisk.llm.secrets import find_secrets
from txnrisk.llm.sharding import shard_by_bytes
from txnrisk.llm.simhash import near_duplicates
from txnrisk.llm.token_counts import TokenStore
from txnrisk.llm.toxicity import learn_toxicity, score_toxicity
from txnrisk.session import materialize, work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_remainder(n: int) -> Column:
    """A lasting division of the documents into ``n`` parts."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, each with its place in its shard."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    # the checksum is taken first, so that the exchange between shards carries no texts
    summed = docs.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
    return shard_by_bytes(summed).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes in which the sources weigh 3, 1, 2 in turn."""
    plan = plan_mix(table(spark, folder, "documents").select("doc_id", "source", "text"), F.array("source"))
    sources = spark.createDataFrame([(s, n, plan.targets[s]) for s, n in plan.sizes.items()], "name string, source_size long, target double")
    return plan.documents.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the smallest document that it reaches over near duplicates."""
    found = near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold passages of benchmark items, also with some words replaced."""
    return benchmark_overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, by a model that learned from the labels of four fifths of the ids."""
    docs = table(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", id_remainder(5) == 0)
    labels = table(spark, folder, "labels").select("doc_id", "toxic").where(id_remainder(5) != 0)
    scored = score_toxicity(docs, learn_toxicity(docs, labels))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that learned from three quarters of the ids."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang").withColumn("held_out", id_remainder(4) == 2)
    model = learn_languages(docs.where("not held_out"), public_pieces())
    return identify_language(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document, with how many look live and how many were copied around."""
    found = find_secrets(table(spark, folder, "documents"))
    base = F.filter("secrets", lambda s: s["kind"] != "opaque")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer, from a new store that takes in all documents."""
    store = TokenStore(spark, work_dir(spark, "tokens"))
    store.apply("all documents", table(spark, folder, "documents"))
    return store.totals()


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether it is kept, by fixed limits and rules that are learned from labels."""
    counted = with_counts(table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    counted = materialize(counted)
    rules = learn_quality_rules(counted.join(table(spark, folder, "labels").select("doc_id", "quality"), "doc_id"))
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return counted.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & verdict(rules)).alias("kept"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(table(spark, folder, "pages")).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of 20 words that came earlier, and a digest of the others."""
    left = drop_repeats(table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
