"""Secrets in texts, told from published examples by who else has them.

Patterns propose candidates. Across the whole corpus, a value that many owners hold is an example that was
copied around; a value that only one or two owners hold looks like a live credential.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from txnrisk.session import materialize

#: kind: (pattern, group whose length counts, least length)
PATTERNS = {
    "assign": (r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
#: Long mixed strings without a telling name beside them. They are reported only if few owners hold them.
OPAQUE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{20,}={0,2}(?![A-Za-z0-9+/_=-])"

SPAN = "array<struct<start: long, end: long, rank: int, kind: string, value: long>>"


#: Matches of one text are walked in parts of this many: Spark copies an array for each item that it appends.
PART = 256


def spans_of(kind: str, rank: int, pattern: str, group: int, least: int) -> Column:
    """The matches of a pattern in ``text`` with their places in code points; ``value`` is the hash of the group.

    Matches and the pieces between them alternate, so their lengths add up to the places: first over whole parts of
    the matches, then within each part.
    """
    regex = F.lit(pattern)
    found = F.arrays_zip(
        F.slice(F.split("text", pattern, -1), 1, F.size(F.regexp_extract_all("text", regex, 0))).alias("gap"),
        F.regexp_extract_all("text", regex, 0).alias("match"),
        F.regexp_extract_all("text", regex, group).alias("secret"),
    )
    sized = F.transform(found, lambda x: F.struct(
        F.char_length(x["gap"]).cast("long").alias("gap"), F.char_length(x["match"]).alias("length"),
        (F.char_length(x["secret"]) >= least).alias("counts"), F.xxhash64(x["secret"]).alias("value")))

    def in_parts(matches: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(matches), F.lit(PART))
        return F.transform(firsts, lambda first: F.slice(matches, first, PART))

    def length(part: Column) -> Column:
        return F.aggregate(part, F.lit(0).cast("long"), lambda sum_, x: sum_ + x["gap"] + x["length"])

    def starts(parts: Column) -> Column:
        begin = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<long>").alias("starts"))
        step = lambda done, part: F.struct((done["at"] + length(part)).alias("at"), F.array_append(done["starts"], done["at"]).alias("starts"))
        return F.aggregate(parts, begin, step, lambda done: done["starts"])

    def add(done: Column, x: Column) -> Column:
        start = done["at"] + x["gap"]
        end = start + x["length"]
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(x["counts"], F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    none = F.array().cast(SPAN)
    placed = lambda part, start: F.aggregate(part, F.struct(start.alias("at"), none.alias("spans")), add, lambda done: done["spans"])
    # an array of one item names a value, so that it is computed once
    parts = F.transform(F.array(sized), in_parts)
    spans = F.flatten(F.flatten(F.transform(parts, lambda p: F.zip_with(p, starts(p), placed))))
    return F.when(F.col("text").rlike(pattern), spans).otherwise(none)


def without_touching(each: DataFrame) -> DataFrame:
    """The spans of each row without those of kind ``opaque`` that touch one of another kind."""
    start, end, named = F.col("span.start"), F.col("span.end"), F.col("span.kind") != "opaque"
    # kinds sort behind each other by rank, opaque last: a named span with the same start counts as an earlier one
    forth = Window.partitionBy("row").orderBy(start, F.col("span.rank"))
    back = Window.partitionBy("row").orderBy(start.desc(), F.col("span.rank").desc())
    open_until, next_start = F.max(F.when(named, end)).over(forth), F.min(F.when(named, start)).over(back)
    placed = each.withColumns({"_touches": F.coalesce(open_until > start, F.lit(False)) | F.coalesce(next_start < end, F.lit(False)), "_named": named})
    return placed.where("_named or not _touches").drop("_touches", "_named")


def find_secrets(docs: DataFrame, repository: str = "source", owner: str = "source", example_owners: int = 3) -> DataFrame:
    """For every row: ``doc_id`` and ``secrets``, an array of (start, end, rank, kind, value, owners, repositories, live).

    Places are code points, the end exclusive, ordered by start and then by kind. ``owners`` and ``repositories``
    count in how many distinct ones the same value stands; ``live`` is false from ``example_owners`` owners on.
    Spans of kind ``opaque`` are kept only if they are live and touch no other span.

    A null text is an empty one. A null owner or repository counts as one of its own. Repeated rows stay, each with
    its spans. Where a row repeats an id with another text, each row keeps its own spans.
    """
    base = [spans_of(kind, i, *rule) for i, (kind, rule) in enumerate(PATTERNS.items())]
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(repository, F.lit("\0")).alias("repository"), F.coalesce(owner, F.lit("\0")).alias("owner"))
    spans = F.concat(*base, spans_of("opaque", len(PATTERNS), OPAQUE, 0, 20))
    # a row of its own for each document: ids may repeat
    rows = materialize(texts.select("doc_id", F.monotonically_increasing_id().alias("row"), "repository", "owner", spans.alias("spans")))

    each = materialize(without_touching(rows.where(F.size("spans") > 0).select("row", "repository", "owner", F.explode("spans").alias("span"))))
    holders = each.select(F.col("span.value").alias("value"), "repository", "owner").distinct()
    spread = holders.groupBy("value").agg(F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories"))
    judged = each.withColumn("value", F.col("span.value")).join(spread, "value").withColumn("live", F.col("owners") < example_owners)
    secret = F.struct("span.start", "span.end", "span.rank", "span.kind", "span.value", "owners", "repositories", "live")
    kept = judged.where("live or span.kind != 'opaque'").groupBy("row").agg(F.array_sort(F.collect_list(secret)).alias("secrets"))
    empty = F.array().cast("array<struct<start: long, end: long, rank: int, kind: string, value: long, owners: long, repositories: long, live: boolean>>")
    return rows.select("doc_id", "row").join(kept, "row", "left").select("doc_id", F.coalesce("secrets", empty).alias("secrets"))
