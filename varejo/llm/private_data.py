"""Finds and redacts personal data with Spark SQL functions only.

Regular expressions propose spans, checksums (Luhn for cards, mod 97 for bank
accounts) and value ranges confirm them, and words shortly before a span raise
its score.  Patterns use possessive quantifiers, so they neither backtrack over
long runs nor need a deep stack.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
#: States that are gathered in one array, and characters of one piece of a text.
BLOCK = 256
MIN_SCORE = 0.5


def digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""
    def value(i: Column) -> Column:
        digit = F.substr(number, F.length(number) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    total = F.aggregate(F.sequence(F.lit(0), F.length(number) - 1), F.lit(0), lambda a, i: a + value(i))
    return total % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an international account number leaves 1 modulo 97, with its
    first four characters moved to the end and letters read as 10 to 35."""
    compact = F.regexp_replace(account, " ", "")
    turned = F.concat(F.substr(compact, F.lit(5)), F.substr(compact, F.lit(1), F.lit(4)))

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 65, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.split(turned, ""), F.lit(0), lambda a, c: F.when(c == "", a).otherwise(step(a, c))) == 1


def ip_parts(address: Column) -> Column:
    """All parts at most 255; leading zeros don't count."""
    return F.forall(F.split(address, "[.]"), lambda p: p.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"))


def between(low: int, high: int):
    return lambda span: F.length(digits(span)).between(low, high)


def card(span: Column) -> Column:
    number = digits(span)
    return F.when(F.length(number).between(13, 19), luhn(number)).otherwise(False)


@dataclass(frozen=True)
class Kind:
    """``needs`` must occur in a text that has a span; ``valid`` confirms a
    match; ``context`` before it adds half a point to ``score``."""

    name: str
    pattern: str
    needs: str
    valid: object = None
    score: float = 1.0
    context: str = ""


#: The text before a match: either the last match or a character that can't start it earlier.
FRESH = r"(?:\G|(?<![{0}]))"
KINDS = (
    Kind("email", FRESH.format("A-Za-z0-9._%+-") + r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    Kind("ip", FRESH.format("0-9") + r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]", ip_parts),
    Kind("card", r"[0-9](?:[\x20-]?+[0-9])++", r"[0-9][0-9\x20-]{11}", card),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", between(9, 15)),
    Kind("iban", r"(?<![A-Z0-9])[A-Z]{2}[0-9]{2}(?:\x20?+[A-Z0-9]){11,30}+(?![A-Z0-9])", "[A-Z]{2}[0-9]{2}", mod97),
    Kind("local_phone", r"(?<![0-9)+-])(?<![0-9)]\x20)\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
         r"[0-9]{3}[\x20.-][0-9]{4}", None, 0.2, "phone|tel|call|mobile|fax|contact"),
    Kind("secret", r"(?<![A-Za-z0-9])[A-Fa-f0-9]{32,64}+(?![A-Za-z0-9])", "[A-Fa-f0-9]{32}", None, 0.2,
         "token|secret|passw|api|key|credential"),
)
SPAN = "struct<kind:string,start:int,end:int,score:double>"


def bound(value: Column, body) -> Column:
    """``body`` of a value that is worked out once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def running(items: Column, first: Column, step) -> Column:
    """The states that ``step(state, item)`` goes through along an array.

    They are gathered in blocks: appending to one long array would copy all of it
    for every item, and take time with the square of its length.
    """
    none = F.slice(F.array(first), 1, 0)

    def walk(a: Column, item: Column) -> Column:
        return bound(step(a["last"], item), lambda s: F.struct(
            s.alias("last"), F.array_append(a["states"], s).alias("states")))

    def blocks(items: Column) -> Column:
        def block(a: Column, i: Column) -> Column:
            inner = F.aggregate(F.slice(items, i, F.lit(BLOCK)), F.struct(a["last"].alias("last"), none.alias("states")), walk)
            return bound(inner, lambda b: F.struct(
                b["last"].alias("last"), F.array_append(a["blocks"], b["states"]).alias("blocks")))

        starts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(BLOCK))
        state = F.struct(first.alias("last"), F.slice(F.array(none), 1, 0).alias("blocks"))
        return F.flatten(F.aggregate(starts, state, block)["blocks"])

    return bound(items, blocks)


def spans_of(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind: leftmost matches that don't overlap."""
    pairs = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("match"))
    pairs = F.filter(pairs, lambda pair: pair["match"].isNotNull())
    first = F.struct(F.lit(0).alias("start"), F.lit(0).alias("end"), F.lit("").alias("match"), F.lit("").alias("before"))

    def walk(a: Column, pair: Column) -> Column:
        start = a["end"] + F.length(pair["gap"])
        before = F.substring(F.concat(a["before"], a["match"], pair["gap"]), -CONTEXT_CHARS, CONTEXT_CHARS)
        return F.struct(start.alias("start"), (start + F.length(pair["match"])).alias("end"),
                        pair["match"].alias("match"), (before if kind.context else F.lit("")).alias("before"))

    def confirmed(m: Column) -> Column:
        return kind.valid(m["match"]) if kind.valid else F.lit(True)

    def scored(m: Column) -> Column:
        score = F.lit(kind.score)
        if kind.context:
            score = score + F.when(m["before"].rlike(f"(?i){kind.context}"), 0.5).otherwise(0.0)
        return F.struct(F.lit(kind.name).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), score.alias("score"))

    found = F.transform(F.filter(running(pairs, first, walk), confirmed), scored)
    found = F.filter(found, lambda s: s["score"] >= MIN_SCORE)
    return F.when(text.rlike(kind.needs), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def private_spans(text: Column, kinds: tuple[Kind, ...] = KINDS) -> Column:
    """Array of (kind, start, end, score) for a text column, by kind as listed,
    then start; positions are code points from 0, the end is exclusive.  Null
    texts have none."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    return F.concat(*(spans_of(text, kind) for kind in kinds))


def with_private_spans(docs: DataFrame, column: str = "private_spans") -> DataFrame:
    """``docs`` with the spans of every whole text in ``column``, which replaces
    one of that name."""
    return docs.withColumn(column, private_spans(F.col("text")))


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping
    spans become one, named after the first."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    first = F.struct(F.lit(0).alias("at"), F.lit(0).alias("start"), F.lit(0).alias("end"), F.lit("").alias("kind"))

    def step(a: Column, s: Column) -> Column:
        return F.struct(a["end"].alias("at"), s["start"].alias("start"), F.greatest(a["end"], s["end"]).alias("end"),
                        s["kind"].alias("kind"))

    def whole(pieces: Column, places: Column) -> Column:
        # Spark finds a character by counting from the start of a string, so each
        # part is cut from the few short pieces that hold it.
        def part(start: Column, end: Column) -> Column:
            held = F.slice(pieces, F.floor(start / BLOCK).cast("int") + 1, F.floor(end / BLOCK).cast("int") - F.floor(start / BLOCK).cast("int") + 1)
            return F.substr(F.array_join(held, ""), start % BLOCK + 1, end - start)

        marked = F.transform(places, lambda p: F.when(p["start"] >= p["at"], F.concat(
            part(p["at"], p["start"]), F.lit("["), p["kind"], F.lit("]"))).otherwise(""))
        return F.concat(F.array_join(marked, ""), part(F.element_at(places, -1)["end"], F.length(text)))

    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    return F.when(F.size(spans) > 0, bound(pieces, lambda cut: bound(
        running(ordered, first, step), lambda places: whole(cut, places)))).otherwise(text)
