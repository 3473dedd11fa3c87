"""Rule-based quality filtering with a ledger of failed rules.

Every rule is evaluated once per document.  The ledger keeps the measurements and one
bit per failed rule, so a policy (a versioned choice of rules) is a bit mask, and the
effect of adding or dropping a rule is an aggregation over the bits: no text is read
again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import SPACE, let, read_corpus, text_of

SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """A named test over the ledger's measurements that is true when a document fails."""

    name: str
    fails: str


#: The order fixes each rule's bit: append new rules, never reorder.
RULES = (
    Rule("too_few_words", "n_words < 50"),
    Rule("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    Rule("symbols", "10 * n_symbols > 3 * n_words"),
    Rule("repeated_lines", "n_lines >= 5 AND 100 * n_dup_lines > 50 * n_lines"),
    Rule("capitals", "100 * n_capitals > 50 * word_chars"),
    Rule("long_words", "word_chars > 20 * n_words"),
    Rule("digits", "100 * n_digits > 30 * word_chars"),
)

#: Versioned policies: the rules that drop a document.
POLICIES = {
    "base": ("too_few_words", "repeated_words"),
    "2024-1": tuple(rule.name for rule in RULES),
}


def policy_mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules; an unknown name is an error."""
    bits = {rule.name: 1 << index for index, rule in enumerate(RULES)}
    return sum(bits[name] for name in set(rules))


def _kept_chars(text: Column, pattern: str) -> Column:
    return F.length(F.regexp_replace(text, pattern, ""))


def _repeated_window_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more, first time included.

    Window hashes are sorted with their positions; equal neighbours are repeats.  The
    sorted positions of the repeats then cover min(3, gap to the next) words each.
    """
    def covered(hashes: Column) -> Column:
        places = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeats(sorted_places: Column) -> Column:
            return F.transform(
                F.filter(sorted_places, lambda p, k: (F.get(sorted_places, k - 1)["h"] == p["h"])
                         | (F.get(sorted_places, k + 1)["h"] == p["h"])), lambda p: p["i"])

        def total(positions: Column) -> Column:
            return F.aggregate(positions, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
                               lambda a, p: F.struct((a["n"] + F.least(F.lit(3), p - a["last"])).alias("n"),
                                                     p.alias("last")), lambda a: a["n"])

        counted = let(places, lambda s: let(F.array_sort(repeats(s)), total))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), counted).otherwise(0)

    def windows(w: Column) -> Column:
        return F.when(F.size(w) < 4, F.array().cast("array<bigint>")).otherwise(
            F.transform(F.slice(w, 1, F.size(w) - 2),
                        lambda a, i: F.xxhash64(a, F.get(w, i + 1), F.get(w, i + 2))))

    return let(words, lambda w: let(windows(w), covered))


def rule_ledger(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, the measurements and ``failed``, a bit per failed rule.

    NULL and empty texts have no words and fail ``too_few_words``.  Repeated rows are
    measured alike.  Symbols are counted one by one; lines count when they hold a word.
    """
    text = F.col("text")
    words = F.array_remove(F.split(text, f"{SPACE}+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\f\r")) != "")
    measured = docs.select("doc_id", text_of().alias("text")).select(
        "doc_id",
        F.struct(F.size(words).alias("n"), _repeated_window_words(words).alias("repeat")).alias("w"),
        let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup"))).alias("l"),
        _kept_chars(text, f"{SPACE}+").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).alias("n_symbols"),
        _kept_chars(text, r"\P{Lu}+").alias("n_capitals"),
        _kept_chars(text, "[^0-9]+").alias("n_digits"))
    ledger = measured.select(
        "doc_id", F.col("w.n").cast("long").alias("n_words"),
        *(F.col(c).cast("long").alias(c) for c in ("word_chars", "n_symbols")),
        F.col("l.dup").cast("long").alias("n_dup_lines"),
        F.col("w.repeat").cast("long").alias("n_repeat_words"),
        F.col("l.n").cast("long").alias("n_lines"),
        *(F.col(c).cast("long").alias(c) for c in ("n_capitals", "n_digits")))
    bits = [F.when(F.expr(rule.fails), 1 << index).otherwise(0) for index, rule in enumerate(RULES)]
    return ledger.withColumn("failed", sum(bits[1:], bits[0]).cast("long"))


def apply_policy(ledger: DataFrame, policy: str) -> DataFrame:
    """The ledger with ``kept``: true where no rule of the policy failed."""
    return ledger.withColumn("kept", F.col("failed").bitwiseAND(policy_mask(POLICIES[policy])) == 0)


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents it fails, and documents only it drops.

    One aggregation over the failure bits; an empty ledger gives zeros.
    """
    mask = policy_mask(POLICIES[policy])
    bits = {name: policy_mask((name,)) for name in POLICIES[policy]}
    failed = F.col("failed").bitwiseAND(mask)
    counts = ledger.agg(*(
        F.struct(F.lit(name).alias("rule"), F.count_if(failed.bitwiseAND(bit) != 0).alias("n_failed"),
                 F.count_if(failed == bit).alias("n_only_this")).alias(name) for name, bit in bits.items()))
    return counts.select(F.inline(F.array(*(F.col(name) for name in bits))))


def run_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ledger of the documents table under the current policy."""
    base = policy_mask(POLICIES["base"])
    ledger = apply_policy(rule_ledger(read_corpus(spark, source_dir)), "2024-1")
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (F.col("failed").bitwiseAND(base) != 0).alias("base_failed"), "kept", "failed")
