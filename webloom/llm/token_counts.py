"""Token counts of texts through a cache of counts by content digest.

Content that was counted before, in this run or an earlier one, is looked up by
its digest and the tokenizer's; only distinct new content is encoded, and its
counts are appended to the cache.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from webloom.llm.common import read_or_empty, values
from webloom.llm.subwords import encoder

CACHE_SCHEMA = T.StructType([T.StructField("digest", T.BinaryType()), T.StructField("n_tokens", T.LongType())])


def tokenizer_version(path: str) -> str:
    """Digest of a tokenizer file; another version of it never meets the counts of this one."""
    with open(path, "rb") as f:
        return hashlib.file_digest(f, "sha256").hexdigest()[:16]


def token_length(tokenizer: str):
    """Column function: how many tokens a text has."""

    def count(texts: pa.Array) -> pa.Array:
        encode = encoder(tokenizer)
        return pa.array([len(encode(t)) // 4 for t in values(texts)], pa.int64())

    return F.arrow_udf(count, T.LongType())


def content_digest(text: Column) -> Column:
    """128 bits that stand for a text's content; null counts as empty."""
    return F.substring(F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)), 1, 16)


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, limit: int = 2048) -> DataFrame:
    """Count the tokens of every text of ``docs (doc_id, text)``.

    ``cache`` is a folder for the stored counts; it keeps one table per tokenizer
    version and is made on first use. Returns ``doc_id``, ``n_bytes`` (UTF-8),
    ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens), one row per row
    of ``docs``: a null text counts as empty, repeated rows and null ids stay as
    they are, other columns are left out.
    """
    spark = docs.sparkSession
    store = f"{cache.rstrip('/')}/tokenizer={tokenizer_version(tokenizer)}"
    text = F.coalesce("text", F.lit(""))
    known = read_or_empty(spark, store, CACHE_SCHEMA).dropDuplicates(["digest"])
    contents = docs.select(content_digest(text).alias("digest"), text.alias("content")).dropDuplicates(["digest"])
    misses = contents.join(known, "digest", "left_anti")
    counted = misses.select("digest", token_length(tokenizer)("content").alias("n_tokens"))
    counted.write.mode("append").parquet(store)

    counts = read_or_empty(spark, store, CACHE_SCHEMA).dropDuplicates(["digest"])
    keyed = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), content_digest(text).alias("digest"))
    return keyed.join(counts, "digest", "left").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
