"""Quality rules whose cutoffs are certified on labelled texts.

Each text gets a few signals, such as the share of symbols. All signals are put on
one scale of severity, on which the usual limit of each, taken from some labelled texts, is the middle. A stratum has one cutoff on
that scale: a text is rejected if any of its signals reaches it. The cutoff is
chosen from labelled texts so that, with high confidence, at most a stated share of
good texts is rejected: every candidate must pass an exact binomial test.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webloom.llm.common import stored, struct_of, values
from webloom.llm.subwords import forget_encoders
from webloom.llm.words import WordCodes, repeated_words

#: Signals of junk. Each lies between 0 and 1, and a higher value is worse.
SIGNALS = ("symbol_share", "capital_share", "exclamation_share", "duplicate_line_share", "repeated_word_share")
#: Steps of severity at which cutoffs are tried.
LEVELS = 100

_MEASURES = pa.schema(
    [(n, pa.int64()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [(n, pa.float64()) for n in SIGNALS]
)
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))


def measure(text: bytes | None, codes: WordCodes) -> tuple:
    """The measures of one text: counts, then the signals."""
    words = (text or b"").split()
    n = len(words)
    if not n:
        return (0, 0, 0, 0, 0) + (0.0,) * len(SIGNALS)
    joined = b"".join(words)
    chars = len(joined.decode("utf-8", "replace"))
    symbols = len(joined) - len(joined.translate(None, b"#*$%&|<>"))
    capitals = len(joined) - len(joined.translate(None, _CAPITALS))
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated_lines = len(lines) - len(set(lines))
    return (
        n, chars, symbols, repeated_lines, repeated_words(codes.of(words), 8),
        symbols / chars, capitals / chars, joined.count(b"!") / chars, repeated_lines / len(lines), 1 - len(set(words)) / n,
    )


def measures(texts: pa.Array) -> pa.Array:
    """The measures of a column of texts."""
    forget_encoders()
    codes = WordCodes()
    return struct_of([measure(t, codes) for t in values(texts)], _MEASURES)


def with_measures(docs: DataFrame, column: str, text: str = "text") -> DataFrame:
    """Add the measures of column ``text`` as one struct column."""
    kind = ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'double'}" for f in _MEASURES)
    return docs.withColumn(column, F.arrow_udf(measures, kind)(F.col(text).cast("binary")))


def passes_test(rejected: int, good: int, risk: float, error: float) -> bool:
    """Whether ``rejected`` of ``good`` texts shows a true rate of at most ``risk``, wrong with chance ``error``.

    True exactly if the upper Clopper-Pearson bound at confidence ``1 - error``
    is at most ``risk``: so few rejections would then be that unlikely at a
    higher rate.
    """
    if not good or rejected >= risk * good:
        return False
    i = np.arange(rejected)
    ratios = np.log((good - i) / (i + 1)) + math.log(risk) - math.log1p(-risk)
    logs = good * math.log1p(-risk) + np.concatenate([[0.0], np.cumsum(ratios)])
    return float(np.exp(logs).sum()) <= error


def certified_cutoff(good: np.ndarray, bad: np.ndarray, risk: float, error: float) -> int | None:
    """The level from which texts are rejected, from counts of good and bad texts by level; None rejects nothing.

    Levels are tested from the highest down until one fails, so all levels before
    it hold at once without a further correction. Among them the one that catches
    most bad texts wins, where a good text lost weighs as much as ten bad ones
    caught; the highest wins a tie.
    """
    lost, caught = np.cumsum(good[::-1])[::-1], np.cumsum(bad[::-1])[::-1]
    best, gain = None, 0
    for level in range(len(good) - 1, 0, -1):
        if not passes_test(int(lost[level]), int(good.sum()), risk, error):
            break
        if caught[level] - 10 * lost[level] > gain:
            best, gain = level, caught[level] - 10 * lost[level]
    return best


def usual_limits(labelled: DataFrame) -> dict[str, float]:
    """The value of each signal that 99.9 % of good texts stay below, between 0.01 and 0.9."""
    found = labelled.where("quality = 1").agg(*[F.percentile_approx(s, 0.999, 10_000).alias(s) for s in SIGNALS]).first()
    return {s: min(max(found[s] or 0.0, 0.01), 0.9) for s in SIGNALS}


def severity(signal: str, limit: float) -> Column:
    """How bad a signal's value is, from 0 to ``LEVELS``: 1 is the worst value, the signal's limit lies in the middle.

    The scale must not depend on the texts that certify a cutoff. Cutoffs on it can then be
    tested one after the other without a correction for the number of signals.
    """
    level = F.floor(LEVELS * (1 - F.log(F.col(signal)) / (2 * math.log(limit))) + 1e-9)
    return F.when(F.col(signal) > 0, F.greatest(level, F.lit(0))).otherwise(0).cast("int")


def fit_cutoffs(measured: DataFrame, labels: DataFrame, risk: float = 0.05, error: float = 0.05) -> tuple[DataFrame, dict[str, float]]:
    """The certified cutoff per stratum from all labelled texts (``stratum`` and ``cutoff``, a severity), and the limits of the scale.

    A quarter of the texts, chosen by their content, sets the limits; the others certify the
    cutoffs. Each text counts once, however many rows repeat it.
    ``measured`` has ``doc_id``, ``text_key``, ``stratum`` and the signals; ``labels`` has
    ``doc_id`` and ``quality`` (1 good, 0 bad, other rows are ignored). With
    confidence ``1 - error`` over all strata together, at most the share ``risk``
    of good texts is rejected in each stratum, by all signals together. The error is
    divided among the strata. A stratum with too few labels to prove anything gets
    no cutoff: with four strata and the default risk, one with fewer than 86 good texts to certify it.
    """
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    texts = measured.join(known, "doc_id").groupBy("stratum", "text_key")
    texts = texts.agg(F.min("quality").alias("quality"), *[F.first(s).alias(s) for s in SIGNALS])
    sets_limits = F.pmod("text_key", F.lit(4)) == 0
    limits = usual_limits(texts.where(sets_limits))
    counts = (
        texts.where(~sets_limits)
        .groupBy("stratum", F.greatest(*[severity(s, limits[s]) for s in SIGNALS]).alias("level"))
        .agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad"))
    )
    strata = counts.select("stratum").distinct().agg(F.count("*").alias("strata"))

    def choose(table: pa.Table) -> pa.Table:
        good, bad = (np.bincount(table["level"], table[c], LEVELS + 1).astype(int) for c in ("good", "bad"))
        level = certified_cutoff(good, bad, risk, error / table["strata"][0].as_py())
        return pa.table({"stratum": table["stratum"].slice(0, 1), "cutoff": pa.array([level], pa.int32())})

    return counts.join(F.broadcast(strata)).groupBy("stratum").applyInArrow(choose, "stratum string, cutoff int"), limits


def _verdict(measured: DataFrame, cutoffs: DataFrame, limits: dict[str, float]) -> DataFrame:
    """Add ``base_failed``, ``failed_signals`` and ``kept`` to rows with measures and a ``stratum``."""
    cuts = cutoffs.select("stratum", F.col("cutoff").alias("_cut"))
    failed = F.array_compact(F.array(*[F.when(severity(s, limits[s]) >= F.col("_cut"), F.lit(s)) for s in SIGNALS]))
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (
        measured.join(cuts, "stratum", "left")
        .withColumn("base_failed", base_failed)
        .withColumn("failed_signals", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_signals") == 0))
    )


def _measured(docs: DataFrame, stratum: str) -> DataFrame:
    """The measures of all texts, written once: they serve the cutoffs and the verdicts."""
    named = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"), "text")
    return stored(with_measures(named, "_m").select("doc_id", "text_key", "stratum", "_m.*"), "quality")


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = 0.05, error: float = 0.05) -> DataFrame:
    """Judge every text of ``docs (doc_id, text, <stratum>)`` by the base rules and the certified cutoffs.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (under 20
    words, or over 30 % of the words in repeated 8-word windows), ``kept`` and
    ``failed_signals`` (signals at or over their cutoff). A null text has no words
    and fails; a null stratum is a stratum of its own. Repeated labels of one id
    count once, as bad if one of them says so.
    """
    measured = _measured(docs, stratum)
    return _verdict(measured, *fit_cutoffs(measured, labels, risk, error)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_signals"
    )


def accepted(docs: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = 0.05, error: float = 0.05) -> DataFrame:
    """The rows of ``docs`` whose text is kept, with all their columns.

    Texts are measured a second time rather than moved to their verdicts.
    """
    cutoffs, limits = fit_cutoffs(_measured(docs, stratum), labels, risk, error)
    cutoffs = stored(cutoffs, "cutoffs")
    rows = docs.select(F.struct(*docs.columns).alias("_row"))
    strata = F.coalesce(F.col(f"_row.{stratum}").cast("string"), F.lit("")).alias("stratum")
    judged = _verdict(with_measures(rows, "_m", "_row.text").select("_row", strata, "_m.*"), cutoffs, limits)
    return judged.where("kept").select("_row.*")
