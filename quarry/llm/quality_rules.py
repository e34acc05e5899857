"""Quality rules whose thresholds come from the corpus itself.

What is normal differs by language and by source: a code forum has symbols, a
poem has repeated lines. Instead of fixed cutoffs, every measure gets a
quantile sketch per language and source. Sketches merge, so each task sketches
its own rows and a hot source costs no more than others. A document fails a
rule when it lies far above the upper quartile of its own group.

Everything runs as built-in expressions on one row; no text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.corpus import stored
from quarry.sources.tables import read_table

WINDOW = 5
BLANKS = " \t\n\x0b\x0c\r"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# Measure and how far above its group's upper quartile it must at least lie to fail.
MARGINS = {
    "symbol_share": 0.03,
    "repeated_word_share": 0.2,
    "duplicate_line_share": 0.5,
    "mean_word_chars": 4.0,
}
SPREADS = 4.0


def _words(text: Column) -> Column:
    """Runs of anything but white space, in order."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def text_measures(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Counts over every whole text, next to the columns ``keep``.

    ``n_words``; ``word_chars``, characters in words; ``n_symbols``, characters
    of markup and menus; ``n_dup_lines``, lines with a word that equal an
    earlier line; ``n_repeat_words``, words inside five-word windows that occur
    twice or more; ``n_lines``, lines with a word. A null text counts as empty.

    Windows are compared by hash. Only texts in which some hash repeats sort
    their windows to see which words are covered.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    base = docs.select(
        *keep,
        _words(text).alias("_words"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        lines.alias("_lines"),
    )
    coded = base.select(
        *keep,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_codes"),
    )
    window = F.transform(
        F.slice("_codes", F.lit(1), F.greatest(F.size("_codes") - (WINDOW - 1), F.lit(0))),
        lambda c, i: F.xxhash64(c, *[F.get("_codes", i + k) for k in range(1, WINDOW)]),
    )
    windows = coded.withColumn("_windows", window).drop("_codes")
    ordered = windows.withColumn(
        "_sorted",
        F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.sort_array(F.transform("_windows", lambda c, i: F.struct(c.alias("code"), i.alias("at")))),
        ),
    ).drop("_windows")
    repeated = F.filter(
        F.transform(
            "_sorted",
            lambda w, i: F.when(
                (w["code"] == F.get("_sorted", i - 1)["code"]) | (w["code"] == F.get("_sorted", i + 1)["code"]), w["at"]
            ),
        ),
        lambda at: at.isNotNull(),
    )
    start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("covered"))
    covered = F.aggregate(
        F.sort_array("_repeated"),
        start,
        lambda acc, at: F.struct(
            at.alias("last"), (acc["covered"] + F.least(F.lit(WINDOW), at - acc["last"])).alias("covered")
        ),
        lambda acc: acc["covered"],
    )
    return (
        ordered.withColumn("_repeated", repeated)
        .drop("_sorted")
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
        .drop("_repeated")
    )


def adaptive_thresholds(measures: DataFrame, by: list[str]) -> DataFrame:
    """For each group, the value of every measure in :data:`MARGINS` above which a document fails.

    That is the upper quartile plus several times its distance from the median,
    and at least a fixed margin, so that groups of near-equal documents do not
    lose their ordinary members.
    """
    sketches = measures.groupBy(*by).agg(*[F.kll_sketch_agg_double(m).alias(m) for m in MARGINS])
    limits = []
    for measure, margin in MARGINS.items():
        upper, middle = (F.kll_sketch_get_quantile_double(measure, F.lit(q)) for q in (0.75, 0.5))
        limits.append((upper + F.greatest(SPREADS * (upper - middle), F.lit(margin))).alias(f"max_{measure}"))
    return sketches.select(*by, *limits)


def quality_rules(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every document: ``base_failed`` and ``kept``.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``. A text fails
    outright with fewer than ten words or more than 20 percent of its words in
    repeated windows; otherwise the thresholds of its language and source
    decide. Rows without a language or source form groups of their own.
    Repeated rows stay and count each time.
    """
    per = lambda a, b: F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0))
    measures = text_measures(docs, ["doc_id", "lang", "source"]).select(
        "*",
        per("n_symbols", "word_chars").alias("symbol_share"),
        per("n_repeat_words", "n_words").alias("repeated_word_share"),
        per("n_dup_lines", "n_lines").alias("duplicate_line_share"),
        per("word_chars", "n_words").alias("mean_word_chars"),
    )
    measures = stored(measures, "text-measures")
    limits = adaptive_thresholds(measures, ["lang", "source"]).withColumnsRenamed({"lang": "_lang", "source": "_source"})
    joined = measures.join(
        limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left"
    )
    failed = F.lit(False)
    for measure in MARGINS:
        failed = failed | (F.col(measure) > F.col(f"max_{measure}"))
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return joined.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base.alias("base_failed"),
        (~base & ~failed).alias("kept"),
        *MARGINS,
    )


def quality_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict for every row of the documents table."""
    return quality_rules(read_table(spark, root, "documents"))
