"""Validation and parsing of raw text cells: built-in expressions, and one function for use inside tasks."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS = "0123456789"


def all_digits(text: Column) -> Column:
    """True when ``text`` is non-empty and holds only the ASCII digits 0-9."""
    return (F.length(text) > 0) & (F.translate(text, _DIGITS, "") == "")


def is_integer_text(cell: Column) -> Column:
    """True when the cell, trimmed of spaces, is an optional sign followed by digits.

    Null cells are not integers.  ``'1024.0'``, ``'1,020'``, ``'nan'`` and the
    empty text are rejected.
    """
    trimmed = F.trim(cell)
    unsigned = F.regexp_replace(trimmed, "^[+-]", "")
    return F.coalesce(all_digits(unsigned), F.lit(False))


def integer_text_value(cell: Column) -> Column:
    """The cell as an int when :func:`is_integer_text` holds, else null."""
    return F.when(is_integer_text(cell), F.trim(cell).try_cast("int"))


def integer_values(cells: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """:func:`integer_text_value` inside a task: the values of UTF-8 cells, and which of them are integers."""
    found = [int(c) if re.fullmatch(rb" *[+-]?[0-9]+ *", c) else None for c in cells]
    known = np.array([v is not None and -1 << 31 <= v < 1 << 31 for v in found], bool)
    return np.array([v if k else 0 for v, k in zip(found, known)], np.int64), known


def annotation_fields(line: Column) -> Column:
    """The line split on the space character with empty pieces dropped.

    Tabs and carriage returns are not separators and stay inside pieces.
    """
    return F.filter(F.split(line, " "), lambda piece: piece != "")


def annotation_parts(line: Column) -> dict[str, Column]:
    """Position, symbol, validity and the quarantine reason of an annotation line.

    A line is valid when it has at least three pieces and the second piece is
    all digits.  The first piece, the time, is ignored.
    """
    pieces = annotation_fields(line)
    n_pieces = F.size(pieces)
    second = F.when(n_pieces >= 2, F.get(pieces, 1))
    third = F.when(n_pieces >= 3, F.get(pieces, 2))
    digits_ok = F.coalesce(all_digits(second), F.lit(False))
    valid = (n_pieces >= 3) & digits_ok
    reason = (F.when(n_pieces < 3, F.lit("short"))
              .when(~digits_ok, F.lit("position")))
    return {
        "pos": F.when(valid, second.try_cast("bigint")),
        "symbol": F.when(valid, third),
        "valid": valid,
        "reason": reason,
    }
