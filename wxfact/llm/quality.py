"""Quality rules as a cascade that stops at a document's first failure.

On a sample, each rule is timed and its rejections counted; the rule that rejects
most for its cost goes first. The order changes only the work, not the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxfact.llm.text import WORD

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\x0c\r"


def order_rules(docs: DataFrame, rules: Mapping[str, Column], sample: int = 2000) -> list[str]:
    """Names of ``rules`` (true: reject), most rejections per second on ``sample`` documents first."""
    some = docs.limit(sample).cache()
    total = some.count()
    gain = {}
    for name, rule in rules.items():
        began = time.perf_counter()
        rejected = some.where(rule).count()
        gain[name] = (rejected + 0.5) / (total + 1) / (time.perf_counter() - began)
    some.unpersist()
    return sorted(rules, key=lambda name: (-gain[name], name))


def first_failure(rules: Mapping[str, Column], order: list[str]) -> Column:
    """The first rule in ``order`` that rejects a document, or null; rules after it aren't evaluated."""
    verdict = F.lit(None).cast("string")
    for name in reversed(order):
        verdict = F.when(F.coalesce(rules[name], F.lit(False)), F.lit(name)).otherwise(verdict)
    return verdict


def text_rules(text: Column) -> dict[str, Column]:
    """Rules on the marks in a text, beside its n_words of ``with_counts``: true rejects."""
    length = F.length(text)
    marks = length - F.length(F.translate(text, SYMBOLS, ""))
    shouts = length - F.length(F.translate(text, "!?", ""))
    return {"symbols": marks * 10 > F.col("n_words"), "shouting": shouts * 5 > F.col("n_words")}


def with_counts(docs: DataFrame, text: str = "text", hash_words: Callable[..., Column] = F.xxhash64) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of the whole text; zeros for null.

    n_repeat_words counts the words in three-word windows that occur at least
    twice. A hash next to the position in one long lets one sort of longs find the
    windows that may be equal; only of those are the words themselves compared.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    has_word = r"[^\x20\x09-\x0D]"
    counted = docs.withColumns(
        {
            "_words": F.regexp_extract_all(value, F.lit(WORD), F.lit(0)),
            "_lines": F.filter(F.split(value, "\n"), lambda line: line.rlike(has_word)),
            "word_chars": F.length(F.translate(value, BLANKS, "")).cast("long"),
            "n_symbols": (F.length(value) - F.length(F.translate(value, SYMBOLS, ""))).cast("long"),
        }
    )
    size = F.size("_words")
    bits = F.length(F.bin(size))

    def window(word: Column, i: Column) -> Column:
        # try_element_at counts from 1
        after = [F.get("_words", i + k) for k in (1, 2)]
        return F.call_function("shiftleft", hash_words(word, *after), bits).bitwiseOR(i.cast("long"))

    windows = F.when(size >= 3, F.slice(F.transform("_words", window), F.lit(1), size - 2))
    hashed = counted.withColumns(
        {"_sorted": F.sort_array(F.coalesce(windows, F.array().cast("array<bigint>"))), "_bits": bits}
    )
    # Equal hashes are neighbours now.
    key = lambda x: F.call_function("shiftright", x, F.col("_bits"))
    twice = F.filter(
        "_sorted",
        lambda x, i: F.coalesce(key(F.get("_sorted", i + 1)) == key(x), F.lit(False))
        | F.coalesce(key(F.get("_sorted", i - 1)) == key(x), F.lit(False)),
    )
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bits")) - 1

    def words_at(x: Column) -> Column:
        i = x.bitwiseAND(mask)
        return F.struct(F.slice("_words", i.cast("int") + 1, F.lit(3)).alias("words"), i.alias("i"))

    hashed = hashed.withColumn("_alike", F.sort_array(F.transform(twice, words_at)))
    same = lambda x, i: F.coalesce(F.get("_alike", i)["words"] == x["words"], F.lit(False))
    repeated = F.filter("_alike", lambda x, i: same(x, i + 1) | same(x, i - 1))
    starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
    # Each window adds the words that the one before it didn't cover.
    covered = F.aggregate(
        starts,
        F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("n")),
        lambda s, x: F.struct(x.alias("last"), (s["n"] + F.least(F.lit(3).cast("long"), x - s["last"])).alias("n")),
        lambda s: s["n"],
    )
    return hashed.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": covered,
        }
    ).drop("_words", "_lines", "_sorted", "_bits", "_alike")


def base_failed() -> Column:
    """Too short, or mostly repetition."""
    return (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)


def count_rules() -> dict[str, Column]:
    """Rules on the counts of ``with_counts``: true rejects."""
    words = F.greatest("n_words", F.lit(1))
    return {
        "repeated lines": F.col("n_dup_lines") * 2 > F.size(F.split("text", "\n")),
        "word length": (F.col("word_chars") < 2 * words) | (F.col("word_chars") > 15 * words),
    }
