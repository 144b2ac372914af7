"""Quality rules for documents, with DataFrame functions only.

Fixed rules reject texts that are too short or mostly repeat themselves. Among the rest, a
document is rejected if its vector of text statistics lies far from the bulk of documents
of its language and source. The bulk is described by minimum-covariance-determinant
estimates: mean and covariance of the share ``BULK`` of documents with the smallest
Mahalanobis distances, found by repeated concentration steps (Rousseeuw and Van Driessen,
1999), so the outliers themselves don't shift them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from dockflow.llm.stages import kept

#: Fixed rules: fewest words, and largest percentage of words in repeated 3-word windows.
MIN_WORDS, MAX_REPEATED = 50, 50
#: Share of a group's documents that the estimates describe, and concentration steps.
BULK, STEPS = 0.75, 4
#: Share of well-behaved documents that the distance may reject.
TAIL = 1e-6
#: A language and source with fewer judged documents is measured with its whole language,
#: and a language with fewer with the whole corpus.
MIN_GROUP = 200
#: Standard deviation added to each statistic, in its own unit: differences below it are
#: no sign of quality even where the bulk does not vary at all. The fixed rules leave values
#: up to 0.5 of repetition and about 0.4 of same lines; the top of that range must be able to
#: reject a document by itself.
LEAST_SPREAD = {"word_length": 0.08, "symbols": 0.03, "same_lines": 0.06, "repetition": 0.075}
STATS = list(LEAST_SPREAD)
GROUP = ["level", "of_lang", "of_source"]

BREAKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` of each whole text; all zero for NULL."""
    def has_word(s: Column) -> Column:
        return F.translate(s, BREAKS, "") != ""

    whole = F.coalesce(F.col(text), F.lit(""))
    lines = docs.withColumn("_lines", F.filter(F.split(whole, "\n"), has_word)).withColumn("_words", F.filter(F.split(whole, "[ \t-\r]+"), lambda w: w != ""))
    words = lines.select(
        *docs.columns,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.translate(whole, BREAKS, "")).cast("long").alias("word_chars"),
        (F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
    )
    window = lambda h, k: F.xxhash64(h, F.get("_hashes", k + 1), F.get("_hashes", k + 2))
    windows = words.withColumn("_windows", F.transform(F.slice("_hashes", F.lit(1), F.greatest(F.size("_hashes") - 2, F.lit(0))), window)).drop("_hashes")
    # Windows in order of their hash, only where some hash occurs twice.
    placed = F.transform("_windows", lambda h, k: F.struct(h.alias("h"), k.alias("k")))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    ordered = windows.withColumn("_ordered", F.when(repeats, F.sort_array(placed))).drop("_windows")
    twice = lambda w, i: (F.get("_ordered", i + 1)["h"] == w["h"]) | (F.get("_ordered", i - 1)["h"] == w["h"])
    starts = ordered.withColumn("_starts", F.sort_array(F.transform(F.filter("_ordered", lambda w, i: F.coalesce(twice(w, i), F.lit(False))), lambda w: w["k"]))).drop("_ordered")
    # Each window covers three words, less those that the next one covers too.
    covered = F.aggregate(
        F.transform("_starts", lambda k, i: F.least(F.lit(3), F.coalesce(F.get("_starts", i + 1) - k, F.lit(3)))), F.lit(0), lambda a, x: a + x
    )
    return starts.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_starts")


def chi_square(x: float, degrees: int) -> float:
    """Probability that a chi-square variable with an even number of degrees is below x."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(degrees // 2))


def chi_square_quantile(share: float, degrees: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square(middle, degrees) < share else (low, middle)
    return low


def _factor(estimates: DataFrame) -> DataFrame:
    """Adds the Cholesky factor ``l_i_j`` of the covariances ``s_i_j`` of each group."""
    for i in range(len(STATS)):
        for j in range(i + 1):
            rest = F.col(f"s_{i}_{j}") - sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
            estimates = estimates.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / F.col(f"l_{j}_{j}"))
    return estimates


def _with_distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Adds the squared Mahalanobis distance of each row from its group's estimates."""
    near = rows.join(estimates, GROUP)
    for i, name in enumerate(STATS):
        rest = F.col(name) - F.col(f"m_{i}") - sum((F.col(f"l_{i}_{k}") * F.col(f"z_{k}") for k in range(i)), F.lit(0.0))
        near = near.withColumn(f"z_{i}", rest / F.col(f"l_{i}_{i}"))
    return near.withColumn("distance", sum((F.col(f"z_{i}") ** 2 for i in range(len(STATS))), F.lit(0.0)))


def covariance_estimates(rows: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimates of ``STATS`` for each ``GROUP`` of rows."""
    size, floor = len(STATS), list(LEAST_SPREAD.values())
    quartiles = rows.groupBy(GROUP).agg(*(F.percentile_approx(c, [0.25, 0.5, 0.75]).alias(c) for c in STATS))
    centre = quartiles.select(
        *GROUP,
        *(F.col(c)[1].alias(f"m_{i}") for i, c in enumerate(STATS)),
        *((((F.col(STATS[i])[2] - F.col(STATS[i])[0]) / 1.349) ** 2 + floor[i] ** 2 if i == j else F.lit(0.0)).alias(f"s_{i}_{j}") for i in range(size) for j in range(i + 1)),
    )
    estimates = kept(_factor(centre), "estimates")
    # The bulk varies less than all well-behaved documents do.
    wider = BULK / chi_square(chi_square_quantile(BULK, size), size + 2)
    for _ in range(STEPS):
        near = _with_distance(rows, estimates)
        bound = near.groupBy(GROUP).agg(F.percentile_approx("distance", BULK, 10_000).alias("bound"))
        bulk = _with_distance(rows, kept(estimates.join(bound, GROUP), "estimates")).where("distance <= bound")
        moments = bulk.groupBy(GROUP).agg(
            *(F.avg(c).alias(f"m_{i}") for i, c in enumerate(STATS)),
            *((F.covar_pop(STATS[i], STATS[j]) * wider + (floor[i] ** 2 if i == j else 0)).alias(f"s_{i}_{j}") for i in range(size) for j in range(i + 1)),
        )
        estimates = kept(_factor(moments), "estimates")
    return estimates


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``doc_id``, the text's counts, ``base_failed``, ``distance`` (squared; NULL if the fixed
    rules reject the document) and ``kept``.

    NULL and empty texts have no words and fail the fixed rules. A NULL language or source
    is a group like any other. Repeated rows are judged each. The estimates are sums and
    quantile sketches gathered on the map side, so one source may hold most documents."""
    own = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.coalesce(F.col(lang_col), F.lit("")).alias("lang"), F.coalesce(F.col(source_col), F.lit("")).alias("source"))
    counts = text_statistics(own).drop("text")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    judged = kept(counts.withColumn("base_failed", failed), "quality")
    vectors = judged.where("not base_failed").select(
        "doc_id", "lang", "source",
        F.log(F.col("word_chars") / F.col("n_words")).alias("word_length"),
        F.sqrt(F.col("n_symbols") / F.col("word_chars")).alias("symbols"),
        F.sqrt(F.col("n_dup_lines") / F.col("n_words")).alias("same_lines"),
        (F.col("n_repeat_words") / F.col("n_words")).alias("repetition"),
    )
    sizes = vectors.groupBy("lang", "source").agg(F.count("*").alias("rows"))
    whole = sizes.groupBy("lang").agg(F.sum("rows").alias("in_lang"))
    level = F.when(F.col("rows") >= MIN_GROUP, 2).when(F.col("in_lang") >= MIN_GROUP, 1).otherwise(0)
    own_group = kept(
        sizes.join(whole, "lang").withColumn("level", level).select(
            "lang", "source", "level", F.when(F.col("level") > 0, F.col("lang")).otherwise("").alias("of_lang"), F.when(F.col("level") > 1, F.col("source")).otherwise("").alias("of_source")
        ), "quality_groups",
    )
    # A whole language or corpus is described by all its documents, also those of sources
    # that are measured by themselves.
    part_of = own_group.select("lang", "source", F.explode(F.array(
        *(F.struct(F.lit(k).alias("level"), (F.col("lang") if k > 0 else F.lit("")).alias("of_lang"), (F.col("source") if k > 1 else F.lit("")).alias("of_source")) for k in range(3))
    )).alias("group")).select("lang", "source", "group.*").join(own_group.select(GROUP).distinct(), GROUP, "left_semi")
    members = kept(vectors.join(part_of, ["lang", "source"]).select(*GROUP, *STATS), "quality_members")
    rows = vectors.join(own_group, ["lang", "source"]).drop("lang", "source")
    distances = _with_distance(rows, covariance_estimates(members)).groupBy("doc_id").agg(F.max("distance").alias("distance"))
    limit = chi_square_quantile(1 - TAIL, len(STATS))
    return judged.join(distances, "doc_id", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= limit)).alias("kept"), "distance",
    )
