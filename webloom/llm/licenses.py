"""Licences of files, from their own notices or from the nearest licence file above them.

Notices and licence files are compared with licence templates by the cosine of
their TF-IDF vectors. A file without a notice takes the licence of the nearest
directory above it that has a licence file. All of it is joins and aggregations.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webloom.llm.license_templates import GRANTS, NAMES, OPENINGS, TEXTS

#: A statement that may name a licence mentions one of these.
MENTION = r"(?i)licen[cs]e|released under|copyright|spdx|public domain|redistribut|hereby granted"
#: Names of licence files.
FILE_NAME = r"(?i)^(un)?(licen[cs]e|copying)([.-][^/]*)?$"
#: The start of a comment line, and the end of a comment.
_COMMENT = r"[ \t]*(?://+|/\*+|\*+/?|#+|--+|;+|%+|<!--)"
#: Words at the start of a licence file that name a long licence.
_OPENING = 12
_TERM = r"([a-z]+[0-9]*|[0-9]+(?:\.[0-9]+)*)"


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_TERM), F.lit(1))


def templates(spark: SparkSession) -> DataFrame:
    """The comparison texts: ``license``, ``template``."""
    rows = [(k, f"licensed under the {v} license") for k, v in NAMES.items()] + [*GRANTS.items(), *TEXTS, *OPENINGS.items()]
    names, texts = zip(*rows, strict=True)
    return spark.createDataFrame(pa.table({"license": names, "template": texts}))


def match_templates(statements: DataFrame, least: float) -> DataFrame:
    """The best template for each row of ``statements (id, statement)``: ``id``, ``license``, ``score``.

    A term's weight is its count times its inverse document frequency among the
    templates. Statements under the cosine ``least`` are left out; of equally good
    templates, the first by name wins.
    """
    spark = statements.sparkSession
    known = templates(spark)
    total = len(NAMES) + len(GRANTS) + len(TEXTS) + len(OPENINGS)
    counts = known.select("license", F.xxhash64("template").alias("template"), F.explode(_terms(F.col("template"))).alias("term")).groupBy("license", "template", "term").count()
    frequency = counts.groupBy("term").agg(F.log((F.lit(total) + 1) / (F.count("*") + 1)).alias("idf"))
    idf = F.coalesce("idf", F.lit(0.0)) + 1
    weighted = counts.join(frequency, "term").withColumn("weight", F.col("count") * idf)
    norm = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy("license", "template")))
    template_vectors = weighted.select("license", "template", "term", (F.col("weight") / norm).alias("template_weight"))

    rare = F.log(F.lit(total + 1.0))
    own = (
        statements.select("id", F.explode(_terms(F.col("statement"))).alias("term"))
        .groupBy("id", "term").count()
        .join(frequency, "term", "left")
        .withColumn("weight", F.col("count") * (F.coalesce("idf", rare) + 1))
    )
    size = own.groupBy("id").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("size"))
    cosine = own.join(template_vectors, "term").groupBy("id", "license", "template").agg(F.sum(F.col("weight") * F.col("template_weight")).alias("dot"))
    scored = cosine.join(size, "id").select("id", "license", (F.col("dot") / F.col("size")).alias("score")).where(F.col("score") >= least)
    return scored.groupBy("id").agg(F.min_by("license", F.struct(-F.round("score", 9), "license")).alias("license"), F.max("score").alias("score"))


def notices(text: Column) -> Column:
    """The parts of a text that may name a licence: comments, paragraphs, and their sentences and lines.

    Comment signs at the start of lines are left out, so that a notice reads on over its line breaks.
    """
    plain = F.regexp_replace(text, f"(?m)^{_COMMENT}", "")
    comments = F.split(F.regexp_replace(text, f"(?m)^(?!{_COMMENT}).*$", "\0"), "\0[\n\0]*")
    comments = F.transform(comments, lambda c: F.regexp_replace(c, f"(?m)^{_COMMENT}", ""))
    paragraphs = F.split(plain, r"\n[ \t\r]*\n")
    sentences = F.flatten(F.transform(F.filter(paragraphs, lambda p: p.rlike(MENTION)), lambda p: F.split(p, r"(?<=[.;])\s+")))
    lines = F.split(text, r"\n|(?<=[.;])\s+")
    parts = F.transform(F.concat(comments, paragraphs, sentences, lines), lambda p: F.trim(F.regexp_replace(p, r"\s+", " ")))
    return F.array_distinct(F.filter(parts, lambda p: p.rlike(MENTION)))


def declared(files: DataFrame) -> DataFrame:
    """Licences that files name by SPDX identifier: the columns of ``files`` without ``text``, ``license`` and ``score``."""
    expressions = F.array_join(F.regexp_extract_all("text", F.lit(r"SPDX-License-Identifier:([^\n]*)"), F.lit(1)), " ")
    names = F.regexp_extract_all(expressions, F.lit(r"([A-Za-z0-9.+-]+)"), F.lit(1))
    known = templates(files.sparkSession).select("license", F.lower("license").alias("_id")).distinct()
    named = files.where(F.col("text").contains("SPDX-License-Identifier:")).withColumn("_name", F.explode(names)).drop("text")
    return named.withColumn("_id", F.regexp_replace(F.lower("_name"), r"(-only|-or-later|\+)$", "")).join(known, "_id").drop("_id", "_name").withColumn("score", F.lit(1.0))


def scan_licenses(files: DataFrame, least: float = 0.6) -> DataFrame:
    """Find the licence of every file of ``files (path, text)``; directories are separated by ``/``.

    Returns one row per row of ``files``: ``path``, ``license``, ``basis`` (``notice``:
    the file names it; ``file``: it is a licence file; ``inherited``: from the nearest
    directory above with a recognised licence file), ``score`` (cosine to the
    template) and ``license_dir`` (where an inherited licence comes from). All but
    ``path`` are null where nothing is found. Of several notices in a file the best
    match counts, then the first by name. Null paths have no directory; null and empty texts have
    no notice; repeated rows are judged alike.
    """
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    directory = F.regexp_replace("path", r"/?[^/]*$", "")
    is_file = F.coalesce(name.rlike(FILE_NAME), F.lit(False))
    # A licence file is compared as a whole and by its first words, any other text notice by notice.
    opening = F.array_join(F.slice(F.split(F.trim(F.regexp_replace("text", r"\s+", " ")), " "), 1, _OPENING), " ")
    candidates = F.when(is_file, F.array("text", opening)).when(F.col("text").rlike(MENTION), notices(F.col("text")))
    named = files.select("path", directory.alias("dir"), is_file.alias("is_file"), F.xxhash64("path", "text").alias("key"), "text")
    keyed = named.drop("text")
    found = named.select("key", "dir", "is_file", F.explode(candidates).alias("statement")).distinct().withColumn("id", F.xxhash64("statement"))
    matches = found.drop("statement").join(match_templates(found.select("id", "statement").dropDuplicates(["id"]), least), "id").drop("id")
    matches = matches.unionByName(declared(named.select("key", "dir", "is_file", "text")))
    best = F.struct(-F.round("score", 9), "license")
    own = matches.groupBy("key").agg(F.min_by("license", best).alias("license"), F.max("score").alias("score"))
    granted = matches.where("is_file").groupBy("dir").agg(F.min_by("license", best).alias("dir_license"), F.max("score").alias("dir_score"))

    # Each distinct directory looks its ancestors up once, however many files it holds.
    steps = F.split("dir", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    above = keyed.select("dir").distinct().select("dir", F.explode(F.array_distinct(ancestors)).alias("license_dir"))
    nearest = (
        above.join(granted.withColumnRenamed("dir", "license_dir"), "license_dir")
        .groupBy("dir")
        .agg(F.max_by(F.struct("license_dir", "dir_license", "dir_score"), F.length("license_dir")).alias("from"))
    )
    inherited = F.col("license").isNull() & F.col("from").isNotNull()
    return (
        keyed
        .join(own, "key", "left")
        .join(nearest, "dir", "left")
        .select(
            "path",
            F.coalesce("license", "from.dir_license").alias("license"),
            F.when(inherited, "inherited").when(F.col("license").isNotNull(), F.when(F.col("is_file"), "file").otherwise("notice")).alias("basis"),
            F.coalesce("score", "from.dir_score").alias("score"),
            F.when(inherited, F.col("from.license_dir")).alias("license_dir"),
        )
    )
