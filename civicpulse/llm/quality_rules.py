"""Quality rules as a ledger of failure bits, with policies applied afterwards.

Every rule is evaluated once for each document. The ledger keeps the
measurements and one bit for each failed rule, so that a policy, a new version
of one, or the question "what would we keep without rule X" is arithmetic on a
long column and reads no text. All steps are DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from civicpulse.llm.names import reserving
from civicpulse.sources.tables import scan_table

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8
PIECE_WORDS = 500

# Rule name -> condition of failing, over the measurements. The place in this list is the rule's bit.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * dup_line_chars > 3 * line_chars",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "few_distinct_words": "n_words >= 50 and 10 * piece_distinct_words < n_words",
}


@dataclass(frozen=True)
class Policy:
    """A named, versioned choice of rules that reject a document."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base", 1, ("too_few_words", "repeated_windows"))
STANDARD = Policy("standard", 3, tuple(RULES))


def _repeated_window_words(words: Column) -> Column:
    """Words inside windows of 8 words that occur at least twice in the text."""
    n = F.size(words)
    prints = F.when(n > WINDOW, F.transform(F.sequence(F.lit(1), F.greatest(n - (WINDOW - 1), F.lit(1))),
                                            lambda i: F.xxhash64(F.slice(words, i, WINDOW))))

    def count(prints: Column) -> Column:
        ranked = F.array_sort(F.transform(prints, lambda p, i: F.struct(p.alias("p"), i.alias("i"))))

        def of_ranked(ranked: Column) -> Column:
            again = F.filter(ranked, lambda x, k: (F.get(ranked, k - 1)["p"] == x["p"]).eqNullSafe(True)
                             | (F.get(ranked, k + 1)["p"] == x["p"]).eqNullSafe(True))
            places = F.array_sort(F.transform(again, lambda x: x["i"]))
            return _let(places, lambda at: F.aggregate(
                F.transform(at, lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - i, F.lit(WINDOW)))),
                F.lit(0), lambda total, x: total + x))

        return _let(ranked, of_ranked)

    return _let(prints, lambda p: F.when(F.size(F.array_distinct(p)) < F.size(p), count(p)).otherwise(0))


def _piece_distinct_words(words: Column) -> Column:
    """Distinct words, counted anew in every 500 words: the share of distinct words falls as a text grows, this one doesn't."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1)), F.lit(PIECE_WORDS))
    return F.aggregate(F.transform(starts, lambda i: F.size(F.array_distinct(F.slice(words, i, PIECE_WORDS)))), F.lit(0), lambda total, x: total + x)


def _let(value: Column, body) -> Column:
    """``body`` over a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


@reserving("_counts")
def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The columns of ``docs`` and the measurements that the rules use.

    Words are separated by ASCII white space. A repeated line equals an earlier
    line that has a word; ``dup_line_chars`` counts its characters, of ``line_chars``. A
    null text has no words. Input columns with a measurement's name are replaced.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    # Arrays leave the row before it is returned: only counts are kept.
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))) > 0)
    counts = F.struct(
        _let(words, lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.size(F.array_distinct(w)).cast("long").alias("n_distinct_words"),
            _piece_distinct_words(w).cast("long").alias("piece_distinct_words"),
            F.coalesce(_repeated_window_words(w), F.lit(0)).cast("long").alias("n_repeat_words"))).alias("w"),
        _let(lines, lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"), F.length(F.array_join(x, "")).cast("long").alias("line_chars"),
            _let(F.array_distinct(x), lambda once: F.struct(
                (F.size(x) - F.size(once)).cast("long").alias("n"),
                (F.length(F.array_join(x, "")) - F.length(F.array_join(once, ""))).cast("long").alias("chars"))).alias("dup"))).alias("l"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"))
    taken = {"n_words", "word_chars", "n_distinct_words", "piece_distinct_words", "n_repeat_words",
             "n_lines", "line_chars", "n_dup_lines", "dup_line_chars", "n_symbols"}
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in taken]
    return docs.select(*kept, F.explode(F.array(counts)).alias("_counts")).select(
        *kept, "_counts.w.*", "_counts.l.n_lines", "_counts.l.line_chars", F.col("_counts.l.dup.n").alias("n_dup_lines"),
        F.col("_counts.l.dup.chars").alias("dup_line_chars"), "_counts.n_symbols")


def ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The measured documents with ``failed_rules``, one bit for each rule of ``RULES`` in their order."""
    bits = [F.when(F.expr(condition), F.lit(1 << bit)).otherwise(0) for bit, condition in enumerate(RULES.values())]
    mask = bits[0].cast("long")
    for bit in bits[1:]:
        mask = mask.bitwiseOR(bit.cast("long"))
    return measure(docs, text_col).withColumn("failed_rules", mask)


def passes(policy: Policy) -> Column:
    """Whether a row of the ledger passes a policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy.mask)) == 0


def ablation(entries: DataFrame, policy: Policy) -> DataFrame:
    """For each rule of a policy: documents that fail it, that fail nothing else, and that pass without it.

    Rows of the ledger are first counted by failure mask, of which there are at
    most two to the number of rules; no text is read again.
    """
    masks = entries.groupBy(F.col("failed_rules").bitwiseAND(F.lit(policy.mask)).alias("mask")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).cast("long").alias("bit"))
                                for r in policy.rules]))
    return (masks.select("mask", "count", rules.alias("r"))
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("mask").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
                 F.sum(F.when(F.col("mask") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("failed_only_this"),
                 F.sum(F.when(F.col("mask").bitwiseAND(F.bitwise_not(F.col("r.bit"))) == 0, F.col("count")).otherwise(0)).alias("kept_without_it")))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality ledger of all documents with the verdicts of the base and the standard policy."""
    entries = ledger(scan_table(spark, base_dir, "documents", ["doc_id", "text"]))
    return entries.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          (~passes(BASE)).alias("base_failed"), (passes(BASE) & passes(STANDARD)).alias("kept"), "failed_rules")
