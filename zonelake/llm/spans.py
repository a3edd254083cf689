"""Positions of regular-expression matches, with DataFrame functions only.

Arrays and texts are worked on in blocks.  Appending to an array or cutting a
text copies or reads what stands before, so a text with very many matches would
otherwise take time that grows with the square of their number.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<kind: string, start: bigint, end: bigint>>"
BLOCK = 256


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _blocks(items: Column, carried: Callable[[Column], Column], add: Callable[[Column, Column], Column]) -> Column:
    """Structs of up to BLOCK ``items``, and ``at``: what the blocks before carry over, from 0 on."""
    cut = F.transform(F.sequence(F.lit(0), F.ceil(F.size(items) / BLOCK).cast("int") - 1), lambda k: F.slice(items, k * BLOCK + 1, BLOCK))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<bigint>").alias("all"))
    ats = F.aggregate(F.transform(cut, carried), start, lambda state, block: F.struct(
        add(state["at"], block).cast("bigint").alias("at"), F.array_append(state["all"], state["at"]).alias("all")), lambda state: state["all"])
    return F.arrays_zip(cut.alias("items"), ats.alias("at"))


def match_spans(text: Column, kind: str, pattern: str, group: int = 0, at_least: int = 0) -> Column:
    """Leftmost non-overlapping matches as an array of (kind, start, end) in code points, end exclusive.

    Matches whose ``group`` is shorter than ``at_least`` are left out after the search.
    """
    none = F.array().cast(SPAN)
    sizes = lambda texts: F.transform(texts, lambda t: F.length(t).cast("bigint"))
    rest = F.split(text, pattern, -1)
    matches = F.arrays_zip(sizes(rest).alias("before"), sizes(F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).alias("whole"),
                           sizes(F.regexp_extract_all(text, F.lit(pattern), F.lit(group))).alias("part"))

    def step(state: Column, match: Column) -> Column:
        begin = state["at"] + match["before"]
        end = begin + match["whole"]
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"))
        found = F.when(match["part"] >= at_least, F.array_append(state["found"], span)).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    def located(found: Column) -> Column:
        total = lambda block: F.aggregate(block, F.lit(0).cast("bigint"), lambda sum_, m: sum_ + m["before"] + m["whole"])
        return F.flatten(F.transform(_blocks(found, total, lambda a, b: a + b), lambda block: F.aggregate(
            block["items"], F.struct(block["at"].alias("at"), none.alias("found")), step, lambda state: state["found"])))

    # The last piece of the split text has no match after it.
    return F.when(text.rlike(pattern), _with(F.filter(matches, lambda m: m["whole"].isNotNull()), located)).otherwise(none)


def joined(spans: Column) -> Column:
    """The spans as kind:start:end, joined by commas in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def replaced(text: Column, spans: Column, by: str) -> Column:
    """The text with each run of overlapping spans (ordered by start) replaced by one string."""
    def cut(source: Column, begin: Column, end: Column) -> Column:
        return F.substring(source, (begin + 1).cast("int"), (end - begin).cast("int"))

    last_end = lambda items: F.array_max(F.transform(items, lambda s: s["end"]))

    def block_text(block: Column) -> Column:
        def pieces(own: Column) -> Column:
            def step(state: Column, span: Column) -> Column:
                apart = (span["start"] > state["at"]) | (state["at"] == 0)
                piece = F.concat(cut(own, state["at"] - block["at"], span["start"] - block["at"]), F.lit(by))
                out = F.when(apart, F.array_append(state["out"], piece)).otherwise(state["out"])
                return F.struct(out.alias("out"), F.greatest(state["at"], span["end"]).alias("at"))

            start = F.struct(F.array().cast("array<string>").alias("out"), block["at"].alias("at"))
            return F.aggregate(block["items"], start, step, lambda state: F.array_join(state["out"], ""))

        return _with(cut(text, block["at"], F.greatest(block["at"], last_end(block["items"]))), pieces)

    clean = lambda found: F.concat(F.array_join(F.transform(_blocks(found, last_end, F.greatest), block_text), ""),
                                   cut(text, last_end(found), F.length(text)))
    return F.when(F.size(spans) > 0, _with(spans, clean)).otherwise(text)
