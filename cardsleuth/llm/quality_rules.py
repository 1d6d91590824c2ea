"""Quality rules whose thresholds follow the data of each language and source.

Every text is measured (words, symbols, repeated lines and word windows). The measures of the texts
that pass the fixed base rules are summarised in mergeable quantile sketches (KLL), one for each
language and source. Sketches of one language merge into a sketch of the language, which stands in
where a source has too few texts. A text is kept if none of its shares lies far beyond a high
quantile of its group. Most texts have no symbols or repeats at all, so quartiles would say nothing
of a group; its limits come from the tail. Where the tail is empty too, the limit is what a few
occurrences make up in a text of the group's median length. All work is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsleuth.llm.common import table
from cardsleuth.session import stored_table

SPACE = r"[\x20\x09-\x0D]"
NO_SPACE = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Share -> quantile up to which a group's shares count as normal, count and length that make up the share,
# and the occurrences that are no fault in any text. Texts full of symbols come in numbers (spam, broken
# markup), so they may be a tenth of a group without setting its limit.
RULES = {
    "symbol_share": (0.85, "n_symbols", "word_chars", 5),
    "dup_line_share": (0.99, "n_dup_lines", "n_lines", 1),
    "repeat_share": (0.99, "n_repeat_words", "n_words", 6),
}
SKETCH_SIZE = 1000  # ranks are right to about 0.3 %, which a quantile of 0.99 needs
MIN_TEXTS = 100  # texts that a source needs in a language to have thresholds of its own


def _windows(words: Column) -> Column:
    """Every three-word window as its 64-bit hash and position, sorted, so that equal ones are neighbours."""
    windows = F.array_sort(F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")),
    ))
    return F.when(F.size(words) >= 4, windows)


def measure_texts(docs: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of every whole text; a null text counts as empty."""
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), f"{SPACE}+"), "")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(NO_SPACE))
    split = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "lang", "source",
        words.alias("words"), lines.alias("lines"),
        F.coalesce(F.regexp_count("text", F.lit(SYMBOLS)), F.lit(0)).cast("long").alias("n_symbols"),
    )
    windows = split.select(
        "doc_id", "lang", "source", "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.greatest(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        (F.greatest(F.size("lines"), F.lit(0)) - F.greatest(F.size(F.array_distinct("lines")), F.lit(0))).cast("long").alias("n_dup_lines"),
        _windows(F.col("words")).alias("w"),
    )
    w = F.col("w")
    again = windows.withColumn("at", F.array_sort(F.transform(
        F.filter(w, lambda x, i: (F.get(w, i - 1)["h"] == x["h"]) | (F.get(w, i + 1)["h"] == x["h"])),
        lambda x: x["i"],
    ))).drop("w")
    at = F.col("at")
    covered = F.aggregate(
        at, F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last")),
        lambda acc, i: F.struct((acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n"), i.alias("last")),
        lambda acc: acc["n"],
    )
    return again.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("at")


def with_shares(measured: DataFrame) -> DataFrame:
    """Add the base verdict and the shares that the adaptive rules judge."""
    return measured.withColumns({
        "base_failed": (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
        **{share: F.coalesce(F.try_divide(count, length), F.lit(0.0)) for share, (_, count, length, _) in RULES.items()},
    })


def adaptive_limits(shares: DataFrame) -> DataFrame:
    """Upper limit of each share per language and source, from merged quantile sketches."""
    good = shares.filter(~F.col("base_failed"))
    measures = [*RULES, *(length for _, _, length, _ in RULES.values())]
    sketches = good.groupBy("lang", "source").agg(*(F.kll_sketch_agg_double(F.col(c).cast("double"), SKETCH_SIZE).alias(c) for c in measures))
    per_lang = sketches.groupBy("lang").agg(*(F.kll_merge_agg_double(c, SKETCH_SIZE).alias(f"{c}_lang") for c in measures))
    both = sketches.alias("s").join(per_lang.alias("l"), F.col("s.lang").eqNullSafe(F.col("l.lang")))

    def quantile(name: str, q: float) -> Column:
        own = F.when(F.kll_sketch_get_n_double(name) >= MIN_TEXTS, F.col(name)).otherwise(F.col(f"{name}_lang"))
        return F.kll_sketch_get_quantile_double(own, F.lit(q))

    def limit(share: str, normal: float, length: str, harmless: int) -> Column:
        tail = 2 * quantile(share, normal) - quantile(share, 0.25)
        return F.greatest(harmless / quantile(length, 0.5), tail).alias(f"max_{share}")

    return both.select("s.lang", "s.source", *(limit(share, q, length, n) for share, (q, _, length, n) in RULES.items()))


def judge_texts(docs: DataFrame) -> DataFrame:
    """Measures, base verdict and final verdict of every document.

    A text with fewer than 50 words, or with over half of them in repeated windows, fails the base
    rules. Any other is kept if each share is within its group's limit or stems from a few occurrences.
    Null languages and sources form groups of their own; repeated rows are judged alike.
    """
    shares = stored_table(with_shares(measure_texts(docs)))
    limits = adaptive_limits(shares)
    same = shares["lang"].eqNullSafe(limits["lang"]) & shares["source"].eqNullSafe(limits["source"])
    within = ~F.col("base_failed")
    for share, (_, count, _, harmless) in RULES.items():
        within &= (F.col(share) <= F.col(f"max_{share}")) | (F.col(count) <= harmless)
    return shares.join(limits, same, "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.coalesce(within, F.lit(False)).alias("kept"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the adaptive quality rules on every document."""
    return judge_texts(table(spark, data_dir, "documents"))
