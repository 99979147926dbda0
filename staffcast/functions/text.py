"""Text predicates and splitting rules."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_decimal_digits(c: Column) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return c.rlike(r"^[0-9]+\z")


def contains_any_ci(c: Column, words: Iterable[str]) -> Column:
    """True when the text contains any of ``words`` in any letter case; NULL text gives False.

    The words match anywhere, so ``vp`` also hits ``MVP Agent``.
    """
    pattern = "(?i)(" + "|".join(_escape(w) for w in words) + ")"
    return F.coalesce(c.rlike(pattern), F.lit(False))


def first_piece(c: Column, sep: str = ",") -> Column:
    """The text before the first ``sep``, untrimmed; the whole text when there is none."""
    return F.substring_index(c, sep, 1)


def _escape(word: str) -> str:
    special = set(r"\.^$|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in word)
