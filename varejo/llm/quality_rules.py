"""Quality rules as a short-circuit cascade, in Spark SQL functions only.

Each rule rejects texts by one measure.  A sample tells what each rule costs
and how much it rejects; the rules then run in order of rejections per cost.
``kept_documents`` takes each measure only when its rule is reached, so a text
that one rule rejects is not measured for the later ones.  ``with_verdict``
returns the measures of every text as well, and has to take them all.  The
order changes the work, never the verdict.
"""

from __future__ import annotations

import re
import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varejo.llm.components import saved


def named(name: str, value: str, body: str) -> str:
    """SQL that computes ``value`` once and uses it by name in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


TEXT = "coalesce(cast(text as string), '')"
WORDS = rf"filter(split({TEXT}, '[\\x20\\x09-\\x0D]+'), w -> w <> '')"
LINES = rf"filter(split({TEXT}, '\\n'), l -> l rlike '[^\\x20\\x09-\\x0D]')"
WINDOWS = ("sort_array(slice(transform(words, (w, i) -> struct(xxhash64(w, get(words, i + 1), get(words, i + 2)) as h,"
           " i as p)), 1, greatest(size(words) - 2, 0)))")
REPEATS = ("sort_array(transform(filter(windows, (x, i) -> x.h = get(windows, i + 1).h or x.h = get(windows, i - 1).h),"
           " x -> x.p))")
REPEATED = named("windows", WINDOWS, named(
    "repeats", REPEATS,
    "aggregate(transform(repeats, (p, i) -> least(3, coalesce(get(repeats, i + 1) - p, 3))), 0L, (a, n) -> a + n)"))
#: Every measure as one SQL expression over the text alone.
MEASURES = {
    "n_words": f"size({WORDS})",
    "word_chars": f"length(array_join({WORDS}, ''))",
    "n_symbols": f"regexp_count({TEXT}, '[#*$%&|<>]')",
    "n_lines": f"size({LINES})",
    "n_dup_lines": named("lines", LINES, "size(lines) - size(array_distinct(lines))"),
    "n_repeat_words": named("words", WORDS, REPEATED),
}


def with_text_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with counts over every whole text; null texts have no words.

    Words are runs of characters other than space and tab to carriage return.
    n_words; word_chars, their code points; n_symbols, characters of
    ``#*$%&|<>``; n_lines, lines that have a word; n_dup_lines, those equal to
    an earlier line; n_repeat_words, words inside three-word windows that occur
    twice or more in the text.

    Equal windows meet by sorting the 64-bit hashes of their words, each with its
    position.
    """
    docs = docs.withColumns({"_words": F.expr(WORDS), "_lines": F.expr(LINES)})
    return docs.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.expr(MEASURES["n_symbols"]).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.expr(named("words", "_words", REPEATED)),
    }).drop("_words", "_lines")


@dataclass(frozen=True)
class Rule:
    """Rejects a text when the SQL condition ``rejects`` holds; it reads the
    text and its measures."""

    name: str
    rejects: str


RULES = (
    Rule("short", "n_words < 50"),
    Rule("repetitive", "100 * n_repeat_words > 50 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("repeated lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule("word length", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
    Rule("capitals", r"2 * regexp_count(text, '\\p{Lu}') > word_chars"),
    Rule("exclamations", "5 * regexp_count(text, '!') > n_words"),
)


def rejects_text(rule: Rule) -> Column:
    """The rule's condition over the text alone; false where it is unknown."""
    condition = re.sub(r"\b\w+\b", lambda m: f"cast({MEASURES[m[0]]} as long)" if m[0] in MEASURES else m[0], rule.rejects)
    return F.coalesce(F.expr(condition), F.lit(False))


def cheapest_order(docs: DataFrame, rules: tuple[Rule, ...], sample_rows: int) -> list[Rule]:
    """Rules by rejections per second, each timed with the measures that it needs,
    on about ``sample_rows`` texts from all over ``docs``."""
    share = min(1.0, sample_rows / max(1, docs.count()))
    sample = saved(docs.select("text").sample(share, seed=1), "rule-sample")

    def seconds(condition: Column) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(condition)).first()[0]
        return time.perf_counter() - began, rejected

    idle = min(seconds(F.col("text") == "")[0] for _ in range(2))
    gain = {}
    for rule in rules:
        cost, rejected = seconds(rejects_text(rule))
        gain[rule] = rejected / max(cost - idle, 1e-3)
    return sorted(rules, key=lambda rule: -gain[rule])


def kept_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = 1000) -> DataFrame:
    """The rows of ``docs`` whose text no rule rejects, with unchanged columns."""
    verdict = F
    for rule in cheapest_order(docs, rules, sample_rows):
        verdict = verdict.when(rejects_text(rule), False)
    return docs.where(verdict.otherwise(True)) if rules else docs


def with_verdict(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = 1000) -> DataFrame:
    """``docs`` with the measures of ``with_text_measures`` and ``kept``: true
    if no rule rejects the text.  Texts without words, and null texts, count as
    short.  Columns of ``docs`` with these names are replaced."""
    measured = with_text_measures(docs)
    verdict = F
    for rule in cheapest_order(docs, rules, sample_rows):
        verdict = verdict.when(F.coalesce(F.expr(rule.rejects), F.lit(False)), False)
    return measured.withColumn("kept", verdict.otherwise(True) if rules else F.lit(True))
