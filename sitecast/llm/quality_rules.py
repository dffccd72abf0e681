"""Rule-based document filter: a table of thresholds compiled into one Spark projection."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8  # words in a repeated passage

# Very frequent function words of the supported languages.
STOP_WORDS = {
    "en": "a and are as at be for from in is it of on or that the this to was with",
    "de": "als auf das dem den der die ein eine im in ist mit nicht sich und von zu",
    "fr": "dans de des du en est et la le les on ou par pour que qui un une",
    "es": "con de del el en es la las lo los no para por que se un una y",
}


@dataclass(frozen=True)
class Rule:
    """A document fails when `metric`, a SQL expression over the measures, is null or outside [least, most]."""

    name: str
    metric: str
    least: float = float("-inf")
    most: float = float("inf")


DEFAULT_RULES = (
    Rule("length", "n_words", least=20),
    Rule("word_length", "try_divide(word_chars, n_words)", least=2, most=20),
    Rule("symbols", "try_divide(n_symbols, n_words)", most=0.2),
    Rule("stop_words", "try_divide(n_stop_words, n_words)", least=0.03),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", most=0.5),
    Rule("repeated_passages", "try_divide(n_repeat_words, n_words)", most=0.3),
)


def measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts that the rules are made of, one row per input row.

    n_words and word_chars (words are runs of anything but ASCII white space), n_symbols,
    n_stop_words, n_lines (lines with a word), n_dup_lines (those equal to an earlier line)
    and n_repeat_words: words inside any run of eight words that occurs twice or more in the
    text. Null and empty texts count zero throughout. Other columns are dropped.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    stop = sorted({w for words in STOP_WORDS.values() for w in words.split()})
    # Each select names an array that the next one reads by position, so that it is built once.
    split = docs.select(F.col(id_col).alias("doc_id"), text.alias("body")).withColumn(
        "words", F.array_remove(F.split("body", SPACE), "")
    )
    lines = F.filter(F.split("body", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    hashed = split.select(
        "doc_id",
        F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        (F.length("body") - F.length(F.translate("body", SYMBOLS, ""))).alias("n_symbols"),
        F.size(F.filter("words", lambda w: w.isin(stop))).alias("n_stop_words"),
        lines.alias("lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("h"),
    )
    windows = F.when(
        F.size("h") >= WINDOW,
        F.transform(
            F.sequence(F.lit(0), F.size("h") - WINDOW), lambda i: F.xxhash64(*[F.get("h", i + k) for k in range(WINDOW)])
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    runs = hashed.withColumn("w", windows).select(
        "*",
        F.when(
            F.size(F.array_distinct("w")) < F.size("w"),
            F.sort_array(F.transform("w", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        )
        .otherwise(F.array().cast("array<struct<h:bigint,i:int>>"))
        .alias("sorted"),
    )
    twice = F.transform(
        "sorted",
        lambda x, k: F.when(
            x["h"].eqNullSafe(F.get("sorted", k - 1)["h"]) | x["h"].eqNullSafe(F.get("sorted", k + 1)["h"]), x["i"]
        ),
    )
    covered = F.aggregate(
        F.sort_array(F.filter(twice, lambda i: i.isNotNull())),
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
        lambda s, i: F.struct(i.alias("last"), (s["n"] + F.least(F.lit(WINDOW), i - s["last"])).alias("n")),
        lambda s: s["n"],
    )
    return runs.select(
        "doc_id",
        *[F.col(c).cast("long").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_stop_words")],
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        covered.cast("long").alias("n_repeat_words"),
    )


def failed(rules: tuple[Rule, ...]) -> Column:
    """Names of the rules that a row of measures fails, as one expression."""
    def broken(r: Rule) -> Column:
        value = F.expr(r.metric).cast("double")
        return ~F.coalesce((value >= r.least) & (value <= r.most), F.lit(False))

    return F.filter(F.array(*[F.when(broken(r), F.lit(r.name)) for r in rules]), lambda n: n.isNotNull())


def rule_report(docs: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """Measures and verdict of every document.

    base_failed: under 20 words, or over 30 % of the words lie in repeated passages.
    kept: neither that nor any rule fails; failed_rules says which did.
    """
    rows = measures(docs)
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return rows.withColumn("base_failed", base).withColumn("failed_rules", failed(rules)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"), "failed_rules",
    )
