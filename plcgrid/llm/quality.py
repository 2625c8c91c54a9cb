"""Quality rules: fixed limits, then robust multivariate outliers per language and source.

Ordinary documents of one language and source resemble each other in length,
word length, share of symbols and repetition. Their usual vector and its
spread come from the minimum covariance determinant: the three quarters of
the documents that lie closest together. A document far from them, by
Mahalanobis distance, is rejected.

The search for those documents begins at three robust first guesses. Each is
refined by concentration steps until no determinant falls any more, and the
smallest determinant wins. A step is an aggregation of sums and quantile
sketches over all documents, so a source of any size is summed up by many
tasks; only a row for each group and guess is ever inverted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plcgrid.llm.storage import saved
from plcgrid.llm.text_statistics import text_statistics

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

CORE_SHARE = 0.75

# Steps go on while the logarithm of some determinant falls by more than this.
SAME_DETERMINANT = 0.01

# The transformed statistics, each with the least standard deviation that is
# assumed for it. Most documents have no symbols or repeats at all, and their
# own spread of 0 would make an outlier of the first one that has.
FEATURES = {
    "log(n_words)": 0.7,
    "log(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / word_chars)": 0.05,
    "sqrt(n_dup_lines / n_words)": 0.1,
    "sqrt(n_repeat_words / n_words)": 0.2,
}
_N = len(FEATURES)
_X = [f"x{i}" for i in range(_N)]
_PAIRS = [(i, j) for i in range(_N) for j in range(i, _N)]

# Squared distances of five normal variables: the median, and what one in a million exceeds.
MEDIAN_DISTANCE = 4.35
MAX_DISTANCE = 35.9


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x0`` .. from ``center`` under ``precision``."""
    away = [F.col(x) - F.col("center")[i] for i, x in enumerate(_X)]
    terms = [(1 if i == j else 2) * away[i] * away[j] * F.col("precision")[i * _N + j] for i, j in _PAIRS]
    return sum(terms[1:], terms[0])


def _inverted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Mean, inverse covariance and log determinant of each row of moments."""
    floor = np.diag(np.square(list(FEATURES.values())))
    for frame in frames:
        cov = np.zeros((len(frame), _N, _N))
        for i, j in _PAIRS:
            cov[:, i, j] = cov[:, j, i] = frame[f"c{i}{j}"].fillna(0)
        cov += floor
        found = {"center": list(frame[_X].to_numpy()), "precision": list(np.linalg.inv(cov).reshape(-1, _N * _N))}
        yield pd.DataFrame({"group": frame["group"], "start": frame["start"], **found, "determinant": np.linalg.slogdet(cov)[1]})


def _spreads(vectors: DataFrame) -> DataFrame:
    """``center``, ``precision`` and ``determinant`` of the vectors of each ``group`` and ``start``."""
    moments = [*[F.avg(x).alias(x) for x in _X], *[F.covar_pop(_X[i], _X[j]).alias(f"c{i}{j}") for i, j in _PAIRS]]
    shape = "group string, start int, center array<double>, precision array<double>, determinant double"
    return saved(vectors.groupBy("group", "start").agg(*moments).mapInPandas(_inverted, shape), "core")


def _first_guesses(vectors: DataFrame) -> DataFrame:
    """Every vector three times, each time with another way to bound what an outlier can do to the covariance.

    Seen from the group's medians, in units of its quartiles' distance, a
    vector is cut off at 2 in each feature, reduced to its direction, or moved
    to the medians if it is far from them.
    """
    quartiles = lambda x: F.percentile_approx(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    middle = saved(vectors.groupBy("group").agg(*[quartiles(x).alias(f"q{i}") for i, x in enumerate(_X)]), "core")
    unit = [F.hypot((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, F.lit(least)) for i, least in enumerate(FEATURES.values())]
    z = [(F.col(x) - F.col(f"q{i}")[1]) / unit[i] for i, x in enumerate(_X)]
    rows = vectors.join(middle, "group").withColumns({f"z{i}": c for i, c in enumerate(z)})
    square = sum((F.col(f"z{i}") * F.col(f"z{i}") for i in range(_N)), F.lit(0.0))
    bounded = [
        lambda c: F.greatest(F.lit(-2.0), F.least(F.lit(2.0), c)),
        lambda c: F.when(square > 0, c * F.sqrt(_N / square)).otherwise(0.0),
        lambda c: F.when(square <= MEDIAN_DISTANCE, c).otherwise(0.0),
    ]
    place = lambda bound: [(F.col(f"q{i}")[1] + unit[i] * bound(F.col(f"z{i}"))).alias(x) for i, x in enumerate(_X)]
    starts = [F.struct(F.lit(n).alias("start"), *place(bound)) for n, bound in enumerate(bounded)]
    return rows.select("group", F.inline(F.array(*starts)))


def core_estimates(vectors: DataFrame) -> DataFrame:
    """``center``, ``precision``, ``determinant`` and ``scale`` of the densest core of each ``group``.

    The core is the share :data:`CORE_SHARE` of the vectors ``x0`` .. whose
    covariance, with the assumed spreads added, has the smallest determinant
    that was found. ``scale`` is what makes distances from it as large as
    those of normal variables, at least 1.
    """
    found = _spreads(_first_guesses(vectors)).withColumn("lowest", F.lit(float("inf")))
    falling = True
    while falling:
        near = vectors.join(found, "group").select("group", "start", *_X, _distance().alias("d"))
        limit = saved(near.groupBy("group", "start").agg(F.percentile_approx("d", CORE_SHARE).alias("limit")), "core")
        core = _spreads(near.join(limit, ["group", "start"]).where("d <= limit"))
        before = found.select("group", "start", "lowest")
        falling = not core.join(before, ["group", "start"]).where(F.col("determinant") < F.col("lowest") - SAME_DETERMINANT).isEmpty()
        found = saved(core.join(before, ["group", "start"]).withColumn("lowest", F.least("lowest", "determinant")), "core")
    best = found.groupBy("group").agg(F.min_by(F.struct("center", "precision", "determinant"), F.struct("determinant", "start")).alias("best"))
    best = saved(best.select("group", "best.*"), "core")
    spread = vectors.join(best, "group").groupBy("group").agg(F.percentile_approx(_distance(), 0.5).alias("d"))
    return best.join(spread.select("group", F.greatest(F.lit(1.0), F.col("d") / MEDIAN_DISTANCE).alias("scale")), "group")


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Statistics and verdict of each row of ``docs``.

    Reads ``doc_id``, ``text``, ``lang`` and ``source``. Returns ``doc_id``,
    the counts of :func:`text_statistics`, ``base_failed`` (fewer than
    :data:`MIN_WORDS` words, or over :data:`MAX_REPEAT_PERCENT` per cent of
    them in repeated runs), ``distance`` (squared and scaled; null where the
    limits failed) and ``kept``. Null texts have no words and fail; a null
    language or source is a group like any other. Groups of every size are
    judged alike. The assumed spreads keep few or equal documents from having
    no spread at all; a document that is alone in its group is its own centre
    and is kept. An empty table gives no rows.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    rows = saved(text_statistics(docs, "doc_id", "lang", "source").withColumn("base_failed", failed), "statistics")

    passed = ~F.col("base_failed")
    group = F.to_json(F.array(*[F.col(x).cast("string") for x in ("lang", "source")]))
    vectors = rows.withColumns({"group": group, **{x: F.when(passed, F.expr(f)) for x, f in zip(_X, FEATURES, strict=True)}})

    found = saved(core_estimates(saved(vectors.where(passed).select("group", *_X), "vectors")), "estimates")
    judged = vectors.join(found, "group", "left").withColumn("distance", F.when(passed, _distance() / F.col("scale")))
    kept = passed & (F.coalesce("distance", F.lit(0.0)) <= MAX_DISTANCE)
    return judged.select("doc_id", *[c for c in rows.columns if c.startswith(("n_", "word_"))], "base_failed", "distance", kept.alias("kept"))
