"""Document quality rules: a table of thresholds compiled into one projection of built-in functions.

Words are runs of characters other than the ASCII white space characters. Nothing here leaves the
JVM, and each document is judged on its own, so the job is one pass without a shuffle.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.tables import read_table, text_or_empty

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
NOT_SYMBOL = r"[^#*$%&|<>]+"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: Very common words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "that", "is", "with", "for", "it",
    "der", "die", "das", "und", "ist", "von", "mit", "nicht", "ein", "eine",
    "le", "la", "les", "de", "et", "est", "un", "une", "que", "dans",
    "el", "los", "en", "y", "se", "no", "por", "con", "para", "una",
)


class Rule(NamedTuple):
    """A document passes while ``least`` <= measure <= ``most``; None leaves a side open."""

    measure: str
    least: float | None
    most: float | None


#: The threshold table. Measures are ratios of the columns that ``measures`` makes.
RULES = (
    Rule("mean_word_chars", 2.0, 20.0),
    Rule("symbols_per_word", None, 0.1),
    Rule("stop_word_share", 0.01, None),
    Rule("duplicate_line_share", None, 0.5),
    Rule("bullet_line_share", None, 0.9),
    Rule("ellipsis_line_share", None, 0.3),
)


def _size(array: Column) -> Column:
    return F.size(array).cast("long")


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def measures(documents: DataFrame, text: str = "text") -> DataFrame:
    """Each row as a struct ``document``, and the counts and ratios of its text as ``_m``; null texts count as empty.

    Repeated three-word windows are found by their 64-bit hashes. Only texts that repeat a window
    have their windows sorted, which brings equal ones together without comparing all pairs.
    """
    split = documents.select(F.struct("*").alias("document"), text_or_empty(text).alias("_text")).withColumns({
        "_words": F.filter(F.split("_text", SPACE), lambda w: w != ""),
        "_lines": F.filter(F.split("_text", "\n"), lambda line: line.rlike(WORD)),
    })
    hashed = split.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    starts = F.when(F.size("_hashes") >= 3, F.sequence(F.lit(0), F.size("_hashes") - 3)).otherwise(
        F.array().cast("array<int>")
    )
    windows = hashed.withColumn(
        "_windows",
        F.transform(starts, lambda i: F.xxhash64(*[F.get(F.col("_hashes"), i + k) for k in range(3)])),
    )
    ordered = windows.withColumn(
        "_sorted",
        F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ).otherwise(F.array().cast("array<struct<h:bigint,i:int>>")),
    )

    def repeated(entry: Column, at: Column) -> Column:
        beside = [F.get(F.col("_sorted"), at + step)["h"] == entry["h"] for step in (-1, 1)]
        return F.coalesce(beside[0], F.lit(False)) | F.coalesce(beside[1], F.lit(False))

    found = ordered.withColumn(
        "_found", F.sort_array(F.transform(F.filter("_sorted", repeated), lambda entry: entry["i"]))
    )
    covered = F.transform(
        "_found", lambda i, at: F.least(F.lit(3), F.coalesce(F.get(F.col("_found"), at + 1) - i, F.lit(3)))
    )
    counted = found.withColumn("_c", F.struct(
        _size(F.col("_words")).alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("_text", NOT_SYMBOL, "")).cast("long").alias("n_symbols"),
        (_size(F.col("_lines")) - _size(F.array_distinct("_lines"))).alias("n_dup_lines"),
        F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_repeat_words"),
        _size(F.filter("_words", lambda w: w.isin(*STOP_WORDS))).alias("n_stop_words"),
        _size(F.col("_lines")).alias("n_lines"),
        _size(F.filter("_lines", lambda line: line.rlike(r"^\s*[-*•]"))).alias("n_bullet_lines"),
        _size(F.filter("_lines", lambda line: line.rlike(r"(\.\.\.|…)\s*$"))).alias("n_ellipsis_lines"),
    ))
    count = lambda name: F.col("_c")[name]
    return counted.withColumn("_m", F.struct(
        "_c.*",
        _share(count("word_chars"), count("n_words")).alias("mean_word_chars"),
        _share(count("n_symbols"), count("n_words")).alias("symbols_per_word"),
        _share(count("n_stop_words"), count("n_words")).alias("stop_word_share"),
        _share(count("n_dup_lines"), count("n_lines")).alias("duplicate_line_share"),
        _share(count("n_bullet_lines"), count("n_lines")).alias("bullet_line_share"),
        _share(count("n_ellipsis_lines"), count("n_lines")).alias("ellipsis_line_share"),
    )).select("document", "_m")


def base_failed(measured: Column) -> Column:
    """Too few words, or more than half of them in repeated three-word windows."""
    return (measured["n_words"] < LEAST_WORDS) | (
        100 * measured["n_repeat_words"] > MOST_REPEATED_PERCENT * measured["n_words"]
    )


def passes(measured: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The threshold table as one boolean expression."""
    checks = [measured[r.measure] >= r.least for r in rules if r.least is not None]
    checks += [measured[r.measure] <= r.most for r in rules if r.most is not None]
    return reduce(lambda a, b: a & b, checks, F.lit(True))


def judge(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: its counts, the base verdict and the verdict of the whole table.

    Null and empty texts have no words and fail. Repeated rows are judged each.
    """
    m = F.col("_m")
    return measures(documents.select("doc_id", "text")).select(
        "document.doc_id",
        *[m[name].alias(name) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        base_failed(m).alias("base_failed"),
        (~base_failed(m) & passes(m, rules)).alias("kept"),
        *[m[r.measure].alias(r.measure) for r in rules],
    )


def keep_good(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents, with all their columns, that pass the base checks and the threshold table."""
    m = F.col("_m")
    # The optimizer moves filters below projections and would copy the measures into each condition,
    # but not past a column like this row number.
    measured = measures(documents).withColumn("_row", F.monotonically_increasing_id())
    return measured.where((F.col("_row") >= 0) & ~base_failed(m) & passes(m, rules)).select("document.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every whole document and say whether the quality rules keep it."""
    return judge(read_table(spark, folder, "documents"))
