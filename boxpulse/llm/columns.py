"""Column expressions that several text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[ \t-\r]+"


def spaced_words(text: Column) -> Column:
    """The runs of characters other than ASCII white space; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once a row, however often ``body`` or its lambdas refer to it."""
    return F.transform(F.array(value), body)[0]


def unit_interval(code: Column) -> Column:
    """A 64-bit hash as a number strictly between 0 and 1."""
    return (F.shiftrightunsigned(code, 12) + F.lit(0.5)) / F.lit(float(1 << 52))


def rewritten(columns: list[str], text: Column) -> list[Column]:
    """The ``columns`` of the row in ``document`` with another ``text``, and ``n_chars`` to match where that changes."""
    old = {c: F.col(f"document.`{c}`") for c in columns}
    length = F.char_length(text).cast("long")
    new = {"text": text, "n_chars": F.when(text.eqNullSafe(old["text"]), old.get("n_chars")).otherwise(length)}
    return [new.get(c, old[c]).alias(c) for c in columns]
