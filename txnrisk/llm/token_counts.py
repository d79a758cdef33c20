"""Token totals by source, language and tokenizer, kept up to date from signed changes.

The store is a folder. Each batch adds the counts of new and revised documents and takes back the counts that
deleted and revised documents had before. Totals are sums over batches, so nothing is ever counted again.
"""

from __future__ import annotations

import base64
import os
import re
import uuid

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from txnrisk.session import ship_package
from txnrisk.sources.tables import read_table_or_empty

#: How a text divides before its bytes are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space of this length is counted by itself, as the pattern fails on very long runs.
LONG_SPACE = re.compile(r"\s{10000,}")
KEY = ["source", "lang", "tokenizer"]
_encodings: dict[str, tiktoken.Encoding] = {}


def count_tokens(encoding: tiktoken.Encoding, text: str) -> int:
    """The number of tokens of ``text``, whatever white space it holds."""
    total, start = 0, 0
    for space in LONG_SPACE.finditer(text):
        # the last character of white space before a word belongs to what follows
        end = space.end() - (space.end() < len(text))
        total += len(encoding.encode_ordinary(text[start : space.start()])) + len(encoding._encode_single_piece(text[space.start() : end]))
        start = end
    return total + len(encoding.encode_ordinary(text[start:]))


def with_token_counts(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """All input columns, ``tokens`` and ``tokenizer``, the name of the rank file.

    By default the file is byte_bpe_50k.tiktoken in TOKENIZER_DIR; only the driver reads it. Null and empty texts
    have no tokens. Strings that name special tokens are ordinary text. Repeated rows stay.
    """
    ship_package(docs.sparkSession)
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    name = os.path.basename(path).removesuffix(".tiktoken")
    with open(path, "rb") as f:
        ranks = f.read()

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        if name not in _encodings:
            merges = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks.splitlines())}
            _encodings[name] = tiktoken.Encoding(name, pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})
        return pd.Series([count_tokens(_encodings[name], t or "") for t in texts], dtype="int64")

    return docs.withColumns({"tokens": count("text"), "tokenizer": F.lit(name)})


class TokenStore:
    """Signed token counts in a folder: ``commits`` names the data folder of every batch that counts."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _commits(self) -> dict[str, str]:
        """Batch name -> data folder."""
        rows = read_table_or_empty(self.spark, f"{self.path}/commits", StructType.fromDDL("batch string, data string"))
        return {r["batch"]: r["data"] for r in rows.collect()}

    def apply(self, batch: str, changed: DataFrame, deleted: DataFrame | None = None, ranks_file: str | None = None) -> None:
        """Commit a batch: ``changed`` (doc_id, source, lang, text) are new or revised rows, ``deleted`` has doc_ids.

        A batch that was committed before changes nothing, so a job may repeat it after a failure; one that broke
        off is not counted. Rows that repeat a doc_id within a batch all count, and go together later. Ids
        to delete that are not known have no effect. An empty batch is committed like any other.
        """
        commits = self._commits()
        if batch in commits:
            return
        data = f"{self.path}/data/{uuid.uuid4().hex}"
        new = with_token_counts(changed.select("doc_id", "source", "lang", "text"), ranks_file).select("doc_id", *KEY, "tokens", F.lit(1).cast("long").alias("documents"))
        entries = new
        if commits:
            before = self.spark.read.schema(new.schema).parquet(*[f"{d}/entries" for d in commits.values()])
            ids = changed.select("doc_id") if deleted is None else changed.select("doc_id").union(deleted.select("doc_id"))
            held = before.join(ids.distinct(), "doc_id", "left_semi").groupBy("doc_id", *KEY).agg(F.sum("tokens").alias("tokens"), F.sum("documents").alias("documents"))
            entries = new.union(held.where("documents > 0").select("doc_id", *KEY, -F.col("tokens"), -F.col("documents")))
        entries.write.parquet(f"{data}/entries")
        stored = self.spark.read.schema(new.schema).parquet(f"{data}/entries")
        stored.groupBy(*KEY).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).write.parquet(f"{data}/totals")
        self.spark.createDataFrame([(batch, data)], "batch string, data string").coalesce(1).write.mode("append").parquet(f"{self.path}/commits")

    def totals(self) -> DataFrame:
        """Documents and tokens by source, language and tokenizer over all batches; groups that became empty are left out."""
        schema = "source string, lang string, tokenizer string, documents long, tokens long"
        folders = [f"{d}/totals" for d in self._commits().values()]
        deltas = self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)
        return deltas.groupBy(*KEY).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents > 0")
