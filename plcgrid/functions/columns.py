"""Column expressions for raw controller readings.

Every function here returns a ``Column`` built only from Spark's built-in
functions, so the expressions stay inside whole-stage code generation and the
optimizer can push simple predicates (``IS NOT NULL``) down to the scan.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Series key: the five parts of a controller tag, in tag order.
KEY = ("site_name", "plc_name", "sub_system_name", "reading_type", "reading_attribute")

# Reading types that carry measured input values; the comparison is case-sensitive.
INPUT_TYPES = ("I", "I1", "I2", "I3", "D1")

# Text layout of a reading time as controllers export it (12-hour clock, no zone).
READING_TIME_FORMAT = "dd-MMM-yyyy h:mm:ss.SSS a"

# Text layout of grid times in the output.
OUTPUT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Grid step of the resampled series, in seconds.
DEFAULT_STEP_SECONDS = 5

# Exact shape of a valid reading time: two-digit day, three-letter month,
# four-digit year, hour 1-12 in one or two digits, two-digit minutes and
# seconds, three-digit milliseconds and AM/PM (case-insensitive).
_READING_TIME_SHAPE = (
    r"\A[0-9]{2}-[A-Za-z]{3}-[0-9]{4} (?:0?[1-9]|1[0-2]):[0-9]{2}:[0-9]{2}"
    r"\.[0-9]{3} [AaPp][Mm]\z"
)

# A plain decimal number over the whole text: optional sign, ASCII digits and
# an optional fraction of ASCII digits.
NUMERIC_VALUE_PATTERN = r"\A[-+]?[0-9]+(?:\.[0-9]+)?\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_reading_time(c: str | Column, fmt: str = READING_TIME_FORMAT) -> Column:
    """Parse reading time text to a timestamp truncated to whole seconds.

    Text that does not have exactly the controller layout gives null, as do
    impossible dates and hours outside 1-12. Milliseconds are dropped, not
    rounded. The wall-clock value is read in the session time zone, which
    the jobs set to UTC.
    """
    c = col_of(c)
    parsed = F.try_to_timestamp(c, F.lit(fmt))
    if fmt == READING_TIME_FORMAT:
        parsed = F.when(c.rlike(_READING_TIME_SHAPE), parsed)
    return F.date_trunc("second", parsed)


def dotted(c: str | Column) -> Column:
    """Tag text with '.' for each '_', as both delimiters are equivalent."""
    return F.replace(col_of(c), F.lit("_"), F.lit("."))


def _stripped(c: str | Column) -> Column:
    """:func:`dotted` without trailing delimiters; the few tags that have any are trimmed, as that is slow."""
    text = dotted(c)
    return F.when(text.endswith("."), F.rtrim(text, F.lit("."))).otherwise(text)


def tag_parts(c: str | Column) -> Column:
    """Array of tag tokens split on '.' or '_'.

    Trailing delimiters are removed first, so trailing empty tokens never
    appear, while leading and inner empty tokens stay as empty strings. An
    empty tag is one empty token; a tag made only of delimiters has none.
    """
    c = col_of(c)
    stripped = _stripped(c)
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, r"\."))
    )


def series_text(c: str | Column) -> Column:
    """The tag's first five tokens, joined by '.': the same text for all tags of a series.

    Meant for tags that passed :func:`has_type`. Split on '.', it gives the tokens
    back, empty ones included. One text is cheaper to shuffle and compare than five.
    """
    return F.substring_index(_stripped(c), ".", len(KEY))


def has_type(c: str | Column, types: tuple[str, ...] = INPUT_TYPES) -> Column:
    """Whether the fourth token of a tag is one of ``types``, found without splitting the tag."""
    return col_of(c).rlike(r"\A(?:[^._]*[._]){3}(?:" + "|".join(re.escape(t) for t in types) + r")(?:[._]|\z)")


def computed_once(c: Column) -> Column:
    """A generator that yields ``c`` exactly once per row.

    Selected in place of ``c``, it makes Spark evaluate ``c`` once per row: a
    filter on the result cannot be pushed below the generator, so the
    optimizer does not copy the expression into that filter and evaluate it a
    second time there. Only one generator is allowed per ``select``.
    """
    return F.explode(F.array(c))


def split_tag_columns(c: str | Column, fields: tuple[str, ...] = KEY) -> list[Column]:
    """The first ``len(fields)`` tag tokens as named columns; missing ones are null."""
    parts = tag_parts(c)
    return [F.get(parts, i).alias(name) for i, name in enumerate(fields)]


def with_tag_parts(df, col: str = "name", fields: tuple[str, ...] = KEY, keep: tuple[str, ...] | None = None):
    """``df`` with the tag parts of ``col`` as ``fields`` (after ``keep``, default all columns).

    The token array is produced once as its own column and the parts are
    read from it in a second projection, so the split runs once per row even
    where Spark would otherwise inline it into every part (as it does in an
    aggregate's result expressions) or repeat it in a filter on a part.
    """
    keep = tuple(df.columns) if keep is None else keep
    with_array = df.select(*keep, computed_once(tag_parts(col)).alias("_tag_parts"))
    return with_array.select(*keep, *[F.get(F.col("_tag_parts"), i).alias(f) for i, f in enumerate(fields)])


def with_series_parts(df, fields: tuple[str, ...] = KEY):
    """``df`` with the tokens of its column ``series`` (:func:`series_text`) as ``fields`` in its place."""
    others = [c for c in df.columns if c != "series"]
    with_array = df.select(*others, computed_once(F.split("series", r"\.")).alias("_parts"))
    return with_array.select(*[F.get("_parts", i).alias(f) for i, f in enumerate(fields)], *others)


def is_input_type(c: str | Column, types: tuple[str, ...] = INPUT_TYPES) -> Column:
    """True when the reading type is one of ``types`` (exact text), false for null."""
    return F.coalesce(col_of(c).isin(*types), F.lit(False))


def is_numeric_text(c: str | Column) -> Column:
    """True when the whole text is a plain decimal number; false for null."""
    return F.coalesce(col_of(c).rlike(NUMERIC_VALUE_PATTERN), F.lit(False))


def truncate_to_int(c: str | Column) -> Column:
    """Integer part of numeric text as a 32-bit int; out of range gives null.

    Meant for text that passed :func:`is_numeric_text`: cutting at the decimal
    point truncates toward zero ('-12.7' is -12, '-0.9' is 0).
    """
    return F.substring_index(col_of(c), ".", 1).try_cast("int")


def epoch_seconds(c: str | Column) -> Column:
    return F.unix_seconds(col_of(c))


def floor_time(c: str | Column, step_seconds: int = DEFAULT_STEP_SECONDS) -> Column:
    """Floor a timestamp to a multiple of ``step_seconds`` epoch seconds."""
    s = epoch_seconds(c)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(step_seconds)))


def int_mean(c: str | Column) -> Column:
    """Aggregate: 64-bit sum of non-null values divided by their count toward zero, 0 if none.

    Written as ``sum`` and ``count`` so Spark aggregates map-side before the
    shuffle instead of carrying every value to the reducer. ``div`` is
    Spark's integral division, which truncates toward zero.
    """
    c = col_of(c)
    n = F.count(c)
    mean = F.call_function("div", F.sum(c.cast("long")), n)
    return F.when(n == 0, F.lit(0)).otherwise(mean).cast("int")


def round_half_up(c: str | Column, scale: int = 2) -> Column:
    """Round a double to ``scale`` places, halves away from zero.

    Spark rounds the shortest decimal text of the double, so 0.575 gives 0.58,
    and a zero result is always 0.0, never -0.0.
    """
    return F.round(col_of(c), scale)


def format_time(c: str | Column, fmt: str = OUTPUT_TIME_FORMAT) -> Column:
    return F.date_format(col_of(c), fmt)
