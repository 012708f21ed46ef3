"""Quality rules: word statistics of documents, and rejection of multivariate outliers.

Documents that are too short or mostly repeat themselves fail at once. For the others, every
language and source gets a robust estimate of location and scatter of its statistics, the
minimum covariance determinant: starting from medians, the estimate is fitted again and again
to the share of documents that lie closest to it, so that junk does not shape what counts as
usual. Documents at a large Mahalanobis distance from their estimate are rejected.

Everything runs as DataFrame expressions. Fitting reads only the narrow table of statistics and
aggregates it per group with partial sums and mergeable quantile sketches, so that a source
with a large share of all documents is spread over all tasks.

* A null or empty text has no words and fails the length rule.
* Null languages and sources form groups of their own.
* Groups with fewer than ``MIN_GROUP`` usable documents are judged by their language as a whole;
  where that is small as well, only the base rules apply.
* Repeated rows are judged one by one and get equal verdicts; an empty table gives an empty one.
* ``keep_usual`` leaves all columns as they are, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.columns import free_name, let, words
from larder.llm.storage import written

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Up to so many windows, a hash of 47 bits and the window's position fit into one number.
MOST_PACKED = 1 << 16
MIN_GROUP = 40
FIT_STEPS = 5
# Each estimate is fitted to this share of a group.
CORE_SHARE = 0.75
# Makes the scatter of the closest three quarters that of all, for five normal variables.
CORE_SCALE = 1.42
# Squared distance that one in 100,000 rows of five normal variables exceeds.
CUTOFF = 30.9
SYMBOLS = r"[#*$%&|<>]+"
HAS_WORD = r"[^\x20\x09-\x0D]"

# Spread that is harmless in any group, in the units of the transformed statistics.
LEAST_SPREAD = {"length": 0.6, "word_length": 0.05, "symbols": 0.04,
                "repeated_lines": 1.0, "repeated_words": 0.15}
AXES = list(LEAST_SPREAD)


def repeated_words(tokens: Column, width: int = 3) -> Column:
    """How many words lie in a window of ``width`` words that occurs more than once.

    Windows are sorted by their hash, so that equal ones meet. Hash and position share one number where
    that leaves enough bits to the hash; for longer texts they are sorted as pairs, which takes more time.
    """
    count = (F.size(tokens) - (width - 1)).cast("bigint")
    places = F.sequence(F.lit(0).cast("bigint"), count - 1)
    span = F.floor(F.lit(2**63 - 1).cast("decimal(19,0)") / count).cast("bigint")
    zero = F.lit(0).cast("bigint")

    def window(at: Column) -> Column:
        return F.xxhash64(*[F.get(tokens, (at + k).cast("int")) for k in range(width)])

    def covered(ordered: Column, name: Callable[[Column], Column], place: Callable[[Column], Column]) -> Column:
        def repeats(value: Column, at: Column) -> Column:
            return (F.coalesce(name(value) == name(F.get(ordered, at - 1)), F.lit(False))
                    | F.coalesce(name(value) == name(F.get(ordered, at + 1)), F.lit(False)))

        return F.aggregate(
            F.sort_array(F.transform(F.filter(ordered, repeats), place)),
            F.struct(zero.alias("end"), zero.alias("total")),
            lambda acc, start: F.struct(
                (start + width).alias("end"),
                (acc["total"] + width - F.greatest(zero, acc["end"] - start)).alias("total")),
            lambda acc: acc["total"])

    packed = let(span, lambda s: F.transform(places, lambda i: F.pmod(window(i), s - 1) * count + i))
    pairs = F.transform(places, lambda i: F.struct(window(i).alias("name"), i.alias("place")))
    return F.when(count < 2, zero).when(
        count <= MOST_PACKED,
        let(F.sort_array(packed), lambda x: covered(x, lambda v: v - v % count, lambda v: v % count))).otherwise(
        let(F.sort_array(pairs), lambda x: covered(x, lambda v: v["name"], lambda v: v["place"])))


def word_statistics(text: Column) -> Column:
    """One struct: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    def of_words(tokens: Column) -> Column:
        joined = F.array_join(tokens, "")
        return F.struct(
            F.size(tokens).cast("bigint").alias("n_words"),
            F.length(joined).cast("bigint").alias("word_chars"),
            (F.length(joined) - F.length(F.regexp_replace(joined, SYMBOLS, "")))
            .cast("bigint").alias("n_symbols"),
            let(F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(HAS_WORD)),
                lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("bigint"))
            .alias("n_dup_lines"),
            repeated_words(tokens).alias("n_repeat_words"))

    return let(words(text), of_words)


def base_failed(stats: Column) -> Column:
    """Too few words, or too large a share of them in repeated windows."""
    return ((stats["n_words"] < MIN_WORDS)
            | (100 * stats["n_repeat_words"] > MAX_REPEATED_PERCENT * stats["n_words"]))


def transformed(stats: Column) -> dict[str, Column]:
    """The statistics on scales on which usual documents spread evenly."""
    n, chars = F.greatest(stats["n_words"], F.lit(1)), F.greatest(stats["word_chars"], F.lit(1))
    return {"length": F.log(n), "word_length": F.log(chars / n),
            "symbols": F.sqrt(stats["n_symbols"] / chars),
            "repeated_lines": F.log1p(stats["n_dup_lines"]),
            "repeated_words": F.sqrt(stats["n_repeat_words"] / n)}


def _group_keys(lang: Column, source: Column) -> tuple[Column, Column]:
    """Names of a document's own group and of its whole language."""
    keep = {"ignoreNullFields": "false"}
    return (F.to_json(F.struct(lang.alias("lang"), source.alias("source")), keep),
            F.to_json(F.struct(lang.alias("lang")), keep))


def _with_distance(rows: DataFrame, out: str) -> DataFrame:
    """Adds the squared Mahalanobis distance of the columns AXES from the estimate on the row."""
    for j, axis in enumerate(AXES):
        rest = F.col(axis) - F.col(f"mean_{j}")
        for k in range(j):
            rest = rest - F.col(f"root_{j}_{k}") * F.col(f"part_{k}")
        rows = rows.withColumn(f"part_{j}", rest / F.col(f"root_{j}_{j}"))
    parts = [F.col(f"part_{j}") for j in range(len(AXES))]
    return rows.withColumn(out, sum((p * p for p in parts[1:]), parts[0] * parts[0])).drop(
        *[f"part_{j}" for j in range(len(AXES))])


def _estimate(core: DataFrame) -> DataFrame:
    """Per group: mean and the triangular root of the covariance, at least LEAST_SPREAD wide."""
    pairs = [(j, k) for j in range(len(AXES)) for k in range(j + 1)]
    table = core.groupBy("group").agg(
        F.count(F.lit(1)).alias("n_core"),
        *[F.avg(axis).alias(f"mean_{j}") for j, axis in enumerate(AXES)],
        *[F.covar_pop(AXES[j], AXES[k]).alias(f"cov_{j}_{k}") for j, k in pairs])
    for k, axis in enumerate(AXES):
        for j in range(k, len(AXES)):
            rest = F.col(f"cov_{j}_{k}") * CORE_SCALE
            if j == k:
                rest = rest + LEAST_SPREAD[axis] ** 2
            for i in range(k):
                rest = rest - F.col(f"root_{j}_{i}") * F.col(f"root_{k}_{i}")
            table = table.withColumn(
                f"root_{j}_{k}", F.sqrt(rest) if j == k else rest / F.col(f"root_{k}_{k}"))
    return table.drop(*[f"cov_{j}_{k}" for j, k in pairs])


def fit_usual(statistics: DataFrame) -> DataFrame:
    """One robust estimate per group, from rows of ``lang, source, stats``."""
    own, whole = _group_keys(F.col("lang"), F.col("source"))
    rows = written(
        statistics.where(~base_failed(F.col("stats")))
        .select(F.explode(F.array(own, whole)).alias("group"),
                *[c.alias(name) for name, c in transformed(F.col("stats")).items()]),
        "usual-statistics")
    counts = rows.groupBy("group").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.percentile_approx(axis, 0.5).alias(f"mean_{j}") for j, axis in enumerate(AXES)])
    start = counts.where(F.col("n") >= MIN_GROUP).select(
        "group", *[f"mean_{j}" for j in range(len(AXES))],
        *[F.lit(LEAST_SPREAD[AXES[j]] if j == k else 0.0).alias(f"root_{j}_{k}")
          for j in range(len(AXES)) for k in range(j + 1)])
    estimate = written(start, "usual-start")
    for _ in range(FIT_STEPS):
        near = _with_distance(rows.join(estimate, "group"), "distance").select(
            "group", *AXES, "distance")
        edge = near.groupBy("group").agg(
            F.percentile_approx("distance", CORE_SHARE).alias("edge"))
        estimate = written(
            _estimate(near.join(edge, "group").where("distance <= edge")), "usual-step")
    return estimate


def judge(rows: DataFrame, estimate: DataFrame) -> DataFrame:
    """``rows`` (with ``lang, source, stats``) plus ``base_failed``, ``distance`` and ``kept``."""
    own, whole = _group_keys(F.col("lang"), F.col("source"))
    columns = [c for c in estimate.columns if c not in ("group", "n_core")]
    exact = estimate.select(F.col("group").alias("own_group"), F.struct(*columns).alias("exact"))
    wider = estimate.select(F.col("group").alias("whole_group"), F.struct(*columns).alias("wider"))
    found = (rows.withColumn("own_group", own).withColumn("whole_group", whole)
             .join(exact, "own_group", "left").join(wider, "whole_group", "left")
             .withColumn("usual", F.coalesce("exact", "wider")))
    found = found.select(*rows.columns,
                         *[c.alias(name) for name, c in transformed(F.col("stats")).items()],
                         *[F.col("usual")[c].alias(c) for c in columns])
    failed = base_failed(F.col("stats"))
    return _with_distance(found, "distance").select(
        *rows.columns, failed.alias("base_failed"), "distance",
        (~failed & F.coalesce(F.col("distance") <= CUTOFF, F.lit(True))).alias("kept"))


def document_quality(documents: DataFrame) -> DataFrame:
    """Statistics and verdict of every document.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    distance (null where no estimate applies), kept.
    """
    statistics = written(
        documents.select("doc_id", "lang", "source", word_statistics(F.col("text")).alias("stats")),
        "document-statistics")
    return judge(statistics, fit_usual(statistics)).select(
        "doc_id", "stats.*", "base_failed", "distance", "kept")


def keep_usual(documents: DataFrame) -> DataFrame:
    """The documents that pass, with their columns unchanged."""
    row = free_name(documents.columns, "document")
    statistics = written(
        documents.select(F.struct(*[documents[c] for c in documents.columns]).alias(row),
                         documents["lang"].alias("lang"), documents["source"].alias("source"),
                         word_statistics(documents["text"]).alias("stats")),
        "documents-with-statistics")
    estimate = fit_usual(statistics.select("lang", "source", "stats"))
    return judge(statistics, estimate).where("kept").select(f"{row}.*")
