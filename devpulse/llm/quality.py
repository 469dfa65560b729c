"""Quality rules: plain limits, and outliers among a language's and source's documents.

Each document is a vector of transformed statistics. For every pair of language
and source, the minimum-covariance-determinant estimate finds the centre and
spread of the three quarters of the documents that lie closest together, so
junk doesn't move what counts as normal. Documents far from the centre by
Mahalanobis distance are rejected.

The estimate of a pair is drawn towards its language's, and that towards
everyone's, as if ``PRIOR`` documents of the wider group belonged to it. So a
pair of few documents leans on its language, and the more it has the less.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from devpulse.session import stored
from devpulse.llm.text import WordIds, covered, window_hashes

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks"]
#: Statistics that a document is judged by, on scales where normal prose is roughly symmetric, and the standard
#: deviation that each is granted at least, so one that hardly varies doesn't reject for a trifle. A short text
#: may well repeat a line.
FEATURES = {
    "word_length": ("ln(word_chars / n_words)", 0.1),
    "symbols": ("sqrt(n_symbols / n_words)", 0.1),
    "marks": ("sqrt(n_marks / n_words)", 0.1),
    "capitals": ("sqrt(n_capitals / word_chars)", 0.1),
    "repeated_lines": ("sqrt(n_dup_lines / n_lines)", 0.2),
    "repeated_words": ("sqrt(n_repeat_words / n_words)", 0.15),
}
#: Documents that the wider group's estimate counts for in a narrower one's.
PRIOR = 200.0
#: Share of a group that its estimate rests on, and passes to find it.
CORE, PASSES = 0.75, 4
#: Squared distance beyond which a document is rejected: ten standard deviations, since lists and tables lie five to eight off.
FARTHEST = 100.0

_SYMBOLS = list(b"#*$%&|<>")
_MARKS = list(b"!?;:\"'()[]{}=_~^/\\@+")
_SPACE = [32, *range(9, 14)]


def _counts(text: bytes, ids: WordIds) -> tuple[int, ...]:
    words = text.split()
    if not words:
        return (0,) * len(COUNTS)
    by_byte = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    chars = int(by_byte.sum() - by_byte[128:192].sum() - by_byte[_SPACE].sum())  # bytes 128 to 191 continue a character
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated = 0
    if len(words) >= 3:
        _, places, counts = np.unique(window_hashes(ids.of(words), 3), return_inverse=True, return_counts=True)
        repeated = int(covered(np.flatnonzero(counts[places] > 1), 3, len(words)).sum())
    marks, capitals = int(by_byte[_MARKS].sum()), int(by_byte[65:91].sum())
    return len(words), chars, int(by_byte[_SYMBOLS].sum()), len(lines) - len(set(lines)), repeated, len(lines), capitals, marks


def with_counts(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """``document`` (the columns to carry, all by default), language, source and the counts of each text."""
    rows = docs.select(
        F.struct(*(carry or ["*"])).alias("document"),
        F.col("lang").cast("string").alias("lang"),
        F.col("source").cast("string").alias("source"),
        F.col("text").cast("binary").alias("bytes"),
    )
    schema = T.StructType([*rows.schema.fields[:3], *(T.StructField(c, T.LongType()) for c in COUNTS)])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = WordIds()
        for batch in batches:
            counts = np.array([_counts(t, ids) for t in pc.fill_null(batch["bytes"], b"").to_pylist()], np.int64).reshape(-1, len(COUNTS))
            yield pa.record_batch(
                [*batch.columns[:3], *(pa.array(c, pa.int64()) for c in counts.T)], names=["document", "lang", "source", *COUNTS]
            )

    return rows.mapInArrow(run, schema)


def _base_failed() -> Column:
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _features(rows: DataFrame) -> DataFrame:
    return rows.withColumns({f"f_{name}": F.when(F.col("n_words") > 0, F.expr(rule)) for name, (rule, _) in FEATURES.items()})


def _squared_distance() -> Column:
    """From the columns ``centre`` and ``whiten``, the inverse root of the covariance by rows."""
    away = [F.col(f"f_{name}") - F.col("centre")[i] for i, name in enumerate(FEATURES)]
    p = len(away)
    axes = [sum((F.col("whiten")[i * p + j] * away[j] for j in range(i + 1)), F.lit(0.0)) for i in range(p)]
    return sum((a * a for a in axes), F.lit(0.0))


def _estimates(groups: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre and whitening matrix of each group from its mean features and products of features."""
    p = len(FEATURES)
    for rows in groups:
        out = []
        for group, means in zip(rows["group"], rows["means"], strict=True):
            centre, products = np.asarray(means[:p], float), np.asarray(means[p:], float).reshape(p, p)
            spread = products - np.outer(centre, centre)
            spread = (spread + spread.T) / 2 + np.diag([least**2 for _, least in FEATURES.values()])
            out.append((group, centre.tolist(), np.linalg.inv(np.linalg.cholesky(spread)).ravel().tolist()))
        yield pd.DataFrame(out, columns=["group", "centre", "whiten"])


def _drawn(groups: DataFrame, width: int) -> DataFrame:
    """``group`` and ``means`` from ``language``, ``group``, count ``n`` and ``width`` ``sums``, drawn towards the wider groups' means."""

    def towards(wider: Column) -> Column:
        return F.zip_with("sums", wider, lambda own, mean: (own + PRIOR * mean) / (F.col("n") + PRIOR))

    groups = stored(groups, "quality-sums")
    total = [F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[i]) for i in range(width))).alias("sums")]
    everyone = groups.agg(*total).first()
    means = F.array(*(F.lit(x / everyone.n if everyone.n else 0.0) for x in everyone.sums))
    languages = groups.groupBy("language").agg(*total).select("language", towards(means).alias("wider"))
    return groups.join(languages, "language").select("group", towards(F.col("wider")).alias("means"))


def robust_estimates(rows: DataFrame) -> DataFrame:
    """``group``, ``centre`` and ``whiten`` by minimum covariance determinant.

    Starts from medians and improves the core pass by pass: the documents
    nearest to the present estimate give the next one, without those that it
    rejects, which may be all of a small group. Distances are counted on a fine
    logarithmic scale, so a pass moves a few numbers for each group.
    """
    p = len(FEATURES)
    f = [F.col(f"f_{name}") for name in FEATURES]
    medians = rows.groupBy("language", "group").agg(F.count("*").cast("double").alias("n"), F.array(*(F.percentile_approx(x, 0.5) for x in f)).alias("sums"))
    medians = medians.withColumn("sums", F.transform("sums", lambda x: x * F.col("n")))
    whiten = np.diag([1 / least for _, least in FEATURES.values()]).ravel().tolist()
    # Estimates and limits are stored: a row for each group, which Spark can join without moving the documents.
    estimates = stored(_drawn(medians, p).select("group", F.col("means").alias("centre"), F.array(*map(F.lit, whiten)).alias("whiten")), "quality-estimates")
    for _ in range(PASSES):
        placed = rows.join(estimates, "group").withColumn("distance", _squared_distance())
        placed = placed.withColumn("level", F.floor(32 * F.log2(F.col("distance") + 1e-6)).cast("int"))
        upto = Window.partitionBy("group").orderBy("level")
        counts = placed.groupBy("group", "level").count().withColumn("upto", F.sum("count").over(upto)).withColumn("all", F.sum("count").over(Window.partitionBy("group")))
        limit = counts.where(F.col("upto") >= CORE * F.col("all")).groupBy("group").agg(F.min("level").alias("limit"))
        placed = placed.join(stored(limit, "quality-limits"), "group")
        core = (F.col("level") <= F.col("limit")) & (F.col("distance") <= FARTHEST)
        sums = F.array(*(F.sum(F.when(core, x).otherwise(0.0)) for x in [*f, *(x * y for x in f for y in f)])).alias("sums")
        groups = placed.groupBy("language", "group").agg(F.count_if(core).cast("double").alias("n"), sums)
        means = _drawn(groups, p + p * p)
        estimates = stored(means.mapInPandas(_estimates, "group string, centre array<double>, whiten array<double>"), "quality-estimates")
    return estimates


def judge_quality(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Count what quality rules look at in each text, and decide which documents to keep.

    Takes ``text``, ``lang``, ``source`` and any other columns. Words are what
    ASCII white space separates. A document fails the base rules with fewer
    than 50 words, so also without text, or with more than half of its words in
    three-word windows that it repeats. The others are kept unless they are
    outliers for their language and source; null is a language or source like
    any other.

    Returns for each input row: ``document`` (the columns in ``carry``), the
    counts in ``COUNTS``, ``base_failed``, ``distance`` (squared, null if
    failed) and ``kept``. Repeated rows are judged alike; an empty table gives
    an empty result.
    """
    counted = _features(stored(with_counts(docs, carry), "quality-counts")).withColumns(
        {"language": F.to_json(F.struct("lang")), "group": F.to_json(F.struct("lang", "source")), "base_failed": _base_failed()}
    )
    estimates = robust_estimates(counted.where(~F.col("base_failed")).select("language", "group", *(f"f_{name}" for name in FEATURES)))
    judged = counted.join(estimates, "group", "left").withColumn("distance", F.when(~F.col("base_failed"), _squared_distance()))
    return judged.select("document", *COUNTS, "base_failed", "distance", F.coalesce(F.col("distance") <= FARTHEST, F.lit(False)).alias("kept"))
