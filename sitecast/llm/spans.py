"""Positions of pattern matches in texts, and texts rebuilt around them, as Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int,value:string>>"


def match_spans(
    text: Column,
    pattern: str,
    hint: str | None = None,
    valid: Callable[[Column], Column] | None = None,
    group: int | None = None,
) -> Column:
    """Leftmost non-overlapping matches of a Java pattern as an array of (start, end, value).

    Positions count code points; the end is exclusive. `hint` is a cheap pattern that every
    text with a match contains: other texts skip the search. `valid` drops matches after the
    search, which does not go back into them; it sees the value of `group`, or the whole match.
    A null text has no matches.

    The matches and the gaps between them come from two searches with the same pattern;
    adding up their lengths gives the positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        found.alias("hit"),
        (F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found).alias("core"),
    )

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["hit"]), F.lit(0))
        # Running totals are kept as text: appending to an array would copy it element by element.
        return F.struct(end.alias("at"), F.concat(state["starts"], start.cast("string"), F.lit(",")).alias("starts"))

    def span(start: Column, piece: Column) -> Column:
        good = piece["hit"].isNotNull() if valid is None else piece["hit"].isNotNull() & valid(piece["core"])
        at = start.cast("int")
        return F.when(
            good,
            F.struct(at.alias("start"), (at + F.length(piece["hit"])).alias("end"), piece["hit"].alias("value")),
        )

    def located(p: Column) -> Column:
        walked = F.aggregate(p, F.struct(F.lit(0).alias("at"), F.lit("").alias("starts")), step)["starts"]
        return F.filter(F.zip_with(F.split(walked, ","), p, span), lambda s: s.isNotNull())

    return F.when(text.rlike(hint or pattern), bound(pieces, located)).otherwise(F.array().cast(SPANS))


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def tagged(spans: Column, kind: str, rank: int) -> Column:
    """Spans with the name of their kind and its place in the order of kinds."""
    return F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"), s["value"].alias("value")
        ),
    )


def spans_text(spans: Column) -> Column:
    """kind:start:end of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def replace_spans(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets, e.g. <EMAIL>.

    Of overlapping spans the first (by start, then end) names the replacement, which covers all of them.
    """
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def step(state: Column, s: Column) -> Column:
        between = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        return F.struct(
            F.greatest(state["at"], s["end"]).alias("at"),
            F.when(s["start"] < state["at"], state["out"])
            .otherwise(F.concat(state["out"], between, F.lit("<"), F.upper(s["kind"]), F.lit(">")))
            .alias("out"),
        )

    rebuilt = F.aggregate(
        ordered,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        step,
        lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, rebuilt).otherwise(text)
