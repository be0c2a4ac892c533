"""The text operators applied to a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webloom.llm.common import read
from webloom.llm.contamination import contamination
from webloom.llm.language_model import score_texts
from webloom.llm.main_text import extract_main_text
from webloom.llm.packing import pack
from webloom.llm.quality import judge
from webloom.llm.repeated_text import report_repeats
from webloom.llm.similar_sets import link_similar
from webloom.llm.token_counts import count_tokens
from webloom.llm.token_files import read_token_files, write_token_files
from webloom.llm.toxicity import score_toxicity
from webloom.sources.storage import output_path


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 2,048."""
    cache = output_path(spark, "token-counts", sf_dir)
    return count_tokens(read(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"), cache)


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read(spark, sf_dir, "pages"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document packed into sequences of 4,096 tokens, by piece."""
    packed = pack(read(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2)
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return score_toxicity(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures of every document, and whether to keep it."""
    return judge(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"))


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every document's token ids to compressed files and read them back."""
    folder = output_path(spark, "token-files", sf_dir)
    files = write_token_files(read(spark, sf_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json"), end_id=0, width=2)
    return read_token_files(files, width=2)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents repeat passages of the benchmark."""
    return contamination(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The component of near-duplicates that every document belongs to."""
    return link_similar(read(spark, sf_dir, "documents"))


def repeated_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats passages of earlier ones."""
    return report_repeats(read(spark, sf_dir, "documents"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How probable every document is, by a model of six sevenths of the documents."""
    return score_texts(read(spark, sf_dir, "documents"), held_out=F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
