"""The lenient travel-duration rule: ISO-8601-like text to total minutes.

A text must start with an upper-case ``P``. After it come, each optional, digits
then ``D`` (days); then, only when the next character is ``T``, digits then ``H``
(hours) and digits then ``M`` (minutes). Reading stops at the first character
that does not fit and the rest is ignored, so seconds, weeks, fractions and
trailing text add nothing: ``PT1H30M45S`` is 90, ``P1W`` and ``PT1.5H`` are 0,
``PT30M2H`` is 30. Digits are ASCII 0-9 with no sign.

The rule is one anchored regular expression evaluated by the JVM, not a Python
function per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DURATION_PARTS = r"^P(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?)?"
"""Groups: days, hours, minutes. An absent group extracts as the empty text."""

MINUTES_PER_DAY = 1440
MINUTES_PER_HOUR = 60


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_leading_p(text: Column | str) -> Column:
    """True when the text starts with upper-case P; null for a null text."""
    return _col(text).startswith("P")


def duration_problem(text: Column | str) -> Column:
    """``'null'`` or ``'no leading P'`` for a text the rule cannot read, else null."""
    t = _col(text)
    return F.when(t.isNull(), F.lit("null")).when(~has_leading_p(t), F.lit("no leading P"))


def _part(t: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(t, DURATION_PARTS, group).try_cast("double"), F.lit(0.0))


def duration_minutes(text: Column | str) -> Column:
    """Total minutes as a double, or null when the text does not start with P."""
    t = _col(text)
    minutes = (
        _part(t, 1) * MINUTES_PER_DAY + _part(t, 2) * MINUTES_PER_HOUR + _part(t, 3)
    )
    return F.when(has_leading_p(t), minutes)
