"""Quality rules whose cutoffs carry a statistical guarantee.

Rules measure faults of a text as percentages. A cutoff is admitted for a
stratum only if an exact binomial bound on labelled texts shows that it rejects
few good ones; the bound is corrected for the number of cutoffs tried. Of the
admitted ones, the cutoff that separates the labels best is used. Everything
runs as DataFrame operations.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.sources.tables import stored


WINDOW = 8
#: Percentages that the learned rules look at.
FAULTS = {
    "symbols": "100 * n_symbols / greatest(word_chars, 1)",
    "repeats": "100 * n_repeat_words / greatest(n_words, 1)",
    "lines": "100 * n_dup_lines / greatest(n_lines, 1)",
    "marks": "100 * n_marks / greatest(word_chars, 1)",
}


def text_measures(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Word, symbol and repetition counts of every text, with the columns in ``keep``."""
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    count = lambda pattern: F.length("text") - F.length(F.regexp_replace("text", pattern, ""))
    hashed = lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)])
    n = F.size("words")
    same = lambda x, other: F.coalesce(F.get("sorted", other)["hash"] == x["hash"], F.lit(False))
    # Positions of windows that occur again, in order; each covers up to eight words not yet counted.
    positions = F.array_sort(F.transform(F.filter("sorted", lambda x, p: same(x, p - 1) | same(x, p + 1)), lambda x: x["at"]))
    covered = F.aggregate(
        positions,
        F.struct(F.lit(0).alias("total"), F.lit(-WINDOW).alias("last")),
        lambda seen, at: F.struct((seen["total"] + F.least(F.lit(WINDOW), at - seen["last"])).alias("total"), at.alias("last")),
        lambda seen: seen["total"],
    )
    return (
        docs.select(*keep, F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("words", F.regexp_extract_all("text", F.lit(r"([^\x20\x09-\x0D]+)")))
        .withColumn("lines", lines)
        .withColumn("windows", F.when(n >= WINDOW, F.transform(F.sequence(F.lit(0), n - WINDOW), hashed)))
        .withColumn("sorted", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))))
        .select(
            *keep,
            n.cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            count(r"[#*$%&|<>]+").cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.coalesce(F.when(F.col("sorted").isNotNull(), covered), F.lit(0)).cast("long").alias("n_repeat_words"),
            F.size("lines").alias("n_lines"),
            count("!+").cast("long").alias("n_marks"),
        )
    )


def binomial_tail_bound(k: Column, n: Column, rate: float) -> Column:
    """Upper bound of the chance of at most ``k`` hits in ``n`` tries of probability ``rate``; exact for k = 0.

    Below the mean the terms of the sum fall faster than the geometric series
    of the last two, which bounds it. At or above the mean the result is 1.
    """

    def log_factorial(x: Column) -> Column:
        y = x + 8
        series = (y + 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y * y * y)
        return series - reduce(lambda a, b: a + b, [F.log(x + j) for j in range(1, 9)])

    last = F.exp(log_factorial(n) - log_factorial(k) - log_factorial(n - k) + k * math.log(rate) + (n - k) * math.log(1 - rate))
    ratio = k * (1 - rate) / ((n - k + 1) * rate)
    return F.when(k == 0, F.exp(n * math.log(1 - rate))).when(ratio < 1, F.least(last / (1 - ratio), F.lit(1.0))).otherwise(1.0)


def admitted_cutoffs(labelled: DataFrame, allowed: float, error: float) -> DataFrame:
    """One row per stratum with the cutoff of every fault; NULL where none is admitted.

    ``labelled`` has stratum, quality (1: good, 0: bad) and the measures.
    """
    levels = F.explode(F.array(*[F.struct(F.lit(name).alias("fault"), F.least(F.floor(F.expr(rate)), F.lit(100)).alias("level")) for name, rate in FAULTS.items()]))
    counts = labelled.select("stratum", "quality", levels.alias("x")).groupBy("stratum", "x.fault", "x.level").agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad"))
    rule = Window.partitionBy("stratum", "fault")
    above = rule.orderBy(F.desc("level")).rowsBetween(Window.unboundedPreceding, 0)
    # A text is rejected if its level reaches the cutoff. Level 0 is no fault.
    tried = F.count(F.lit(1)).over(Window.partitionBy())
    chance = binomial_tail_bound(F.col("rejected").cast("double"), F.col("all_good").cast("double"), allowed / len(FAULTS))
    best = (
        counts.withColumn("rejected", F.sum("good").over(above))
        .withColumn("caught", F.sum("bad").over(above))
        .withColumn("all_good", F.sum("good").over(rule))
        .withColumn("tried", tried)
        .where("level > 0")
        .where((chance * F.col("tried") <= error) & (F.col("caught") > F.col("rejected")))
        .groupBy("stratum", "fault")
        .agg(F.max(F.struct((F.col("caught") - F.col("rejected")).alias("gain"), "level"))["level"].alias("cutoff"))
    )
    return best.groupBy("stratum").agg(*[F.max(F.when(F.col("fault") == name, F.col("cutoff"))).alias(f"max_{name}") for name in FAULTS])


def judge_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang", allowed: float = 0.05, error: float = 0.05) -> DataFrame:
    """Measure every text and keep it unless a rule rejects it.

    ``docs`` has doc_id, text and the column ``stratum``; ``labels`` has doc_id
    and quality (1: good, 0: bad). Returns per row: doc_id, n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, base_failed (under 20 words, or over
    30% of them in repeated eight-word windows) and kept.

    With probability 1 - ``error``, the learned cutoffs together reject at most
    the part ``allowed`` of good texts in every stratum. Where labels are too
    few to show that, only the fixed rules apply. NULL texts have no words and
    fail. A NULL stratum is one of its own. Repeated rows each get their
    result; a doc_id with several labels counts as bad if one is.
    """
    measured = stored(text_measures(docs.withColumn("stratum", F.coalesce(F.col(stratum).cast("string"), F.lit(""))), ["doc_id", "stratum"]), "measures")
    known = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    cutoffs = stored(admitted_cutoffs(measured.join(known, "doc_id"), allowed, error), "cutoffs")
    passes = [F.coalesce(F.floor(F.expr(rate)) < F.col(f"max_{name}"), F.lit(True)) for name, rate in FAULTS.items()]
    failed = F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    return measured.join(cutoffs, "stratum", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & reduce(lambda a, b: a & b, passes)).alias("kept")
    )
