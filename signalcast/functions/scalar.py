"""Scalar column expressions.

Everything here returns a ``pyspark.sql.Column`` built from built-in functions, so it runs
inside the JVM under whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that a source writes for "no value"; they load as NULL, not as an error.
MISSING_TOKENS = ("NA", "NaN", "nan", "null", "NULL", "N/A")

# A decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# An observation time: YYYY-MM-DD, optionally followed by HH:MM:SS and a 1-6 digit fraction.
OBS_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$"

_INF = float("inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters removed around text values: blank, tab, line feed, carriage return, form feed and
# vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_ws(c) -> Column:
    """Removes leading and trailing white space (blanks, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def finite_or_null(c) -> Column:
    """NULL for NaN and for both infinities, the value otherwise."""
    c = _col(c)
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(_INF)), F.lit(None).cast("double")).otherwise(c)


def nan_to_null(c) -> Column:
    """NULL for NaN; infinities are kept."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def is_missing_text(c, *, stripped: bool = False) -> Column:
    """True when trimmed text is NULL, empty or one of the missing-value tokens."""
    s = _col(c) if stripped else strip_ws(c)
    return s.isNull() | (s == "") | s.isin(*MISSING_TOKENS)


def is_decimal_text(c, *, stripped: bool = False) -> Column:
    """True when trimmed text is a decimal number."""
    s = _col(c) if stripped else strip_ws(c)
    return F.coalesce(s.rlike(DECIMAL_PATTERN), F.lit(False))


def parse_decimal_text(c, *, stripped: bool = False) -> Column:
    """Parses value text into a double.

    NULL, empty text and missing tokens give NULL; a decimal number gives its double; any other
    text gives NULL.  The result is never NaN or infinite (an overflowing exponent gives NULL).
    ``stripped`` says the text is already trimmed.
    """
    s = _col(c) if stripped else strip_ws(c)
    value = F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))
    return finite_or_null(value)


def parse_obs_time(c, *, stripped: bool = False) -> Column:
    """Parses observation-time text into ``timestamp_ntz``.

    Accepts ``YYYY-MM-DD`` (midnight) and ``YYYY-MM-DD HH:MM:SS`` with an optional fraction of one
    to six digits, after trimming white space.  Other text, impossible dates and NULL give NULL.
    The text is matched first and then assembled field by field, so no time zone is involved.
    ``stripped`` says the text is already trimmed.
    """
    s = _col(c) if stripped else strip_ws(c)
    ok = s.rlike(OBS_TIME_PATTERN)
    has_time = F.length(s) > 10
    year = F.substring(s, 1, 4).cast("int")
    month = F.substring(s, 6, 2).cast("int")
    day = F.substring(s, 9, 2).cast("int")
    hour = F.when(has_time, F.substring(s, 12, 2).cast("int")).otherwise(F.lit(0))
    minute = F.when(has_time, F.substring(s, 15, 2).cast("int")).otherwise(F.lit(0))
    second_text = F.substring(s, 18, 9)
    second = F.when(has_time, second_text.cast("decimal(8,6)")).otherwise(F.lit(0).cast("decimal(8,6)"))
    in_range = ~has_time | (F.substring(s, 18, 2) < F.lit("60"))
    return F.when(
        F.coalesce(ok, F.lit(False)) & in_range,
        F.try_make_timestamp_ntz(year, month, day, hour, minute, second),
    )


def parse_date_text(c, fmt: str = "yyyy-MM-dd") -> Column:
    """Parses text with an explicit datetime pattern into ``timestamp_ntz``; NULL stays NULL.

    Text that does not match raises an error when evaluated (``to_timestamp_ntz`` under ANSI
    mode), because silently guessing another format would reorder a series.
    """
    return F.to_timestamp_ntz(strip_ws(c), F.lit(fmt))


def ntz_to_instant(c) -> Column:
    """The ``timestamp_ntz`` wall-clock value as a ``timestamp`` of the same digits in UTC.

    Event-time operators (watermarks) need ``timestamp``; this conversion does not depend on the
    session time zone.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, _col(c)))


def instant_to_ntz(c) -> Column:
    """The inverse of :func:`ntz_to_instant`."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(c)), epoch)


def signed_log(c) -> Column:
    """``sign(y) * ln(1 + |y|)``: compresses heavy tails, keeps the sign, strictly increasing."""
    c = _col(c)
    return F.signum(c) * F.log1p(F.abs(c))


def signed_exp(c) -> Column:
    """The inverse of :func:`signed_log`: ``sign(p) * (e^|p| - 1)``."""
    c = _col(c)
    return F.signum(c) * F.expm1(F.abs(c))


def round_half_even(c, digits: int = 4) -> Column:
    """Rounds to ``digits`` places, halves to even, on the double ``c * 10^digits``.

    ``rint`` rounds the scaled double exactly as a float rounding would, which is what a served
    prediction shows; Spark's ``round``/``bround`` work on the decimal expansion instead.
    """
    scale = float(10**digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def pct_change(x, prev) -> Column:
    """Fractional change ``x / prev - 1``.

    A zero ``prev`` gives signed infinity by the sign of ``x``, or NULL when ``x`` is zero too, so
    the result is never NaN and never raises under ANSI mode.
    """
    x, prev = _col(x), _col(prev)
    return (
        F.when(x.isNull() | prev.isNull(), F.lit(None).cast("double"))
        .when((prev == 0) & (x > 0), F.lit(_INF))
        .when((prev == 0) & (x < 0), F.lit(-_INF))
        .when(prev == 0, F.lit(None).cast("double"))
        .otherwise(F.try_divide(x, prev) - F.lit(1.0))
    )


# Coefficients of Wichura's algorithm AS 241 (PPND16, Applied Statistics 37(3), 1988), which gives
# the standard normal quantile to about 1e-16.  Each list runs from the constant term upward.
_AS241_CENTRAL_NUM = [
    3.387132872796366608, 133.14166789178437745, 1971.5909503065514427, 13731.693765509461125,
    45921.953931549871457, 67265.770927008700853, 33430.575583588128105, 2509.0809287301226727,
]
_AS241_CENTRAL_DEN = [
    1.0, 42.313330701600911252, 687.1870074920579083, 5394.1960214247511077,
    21213.794301586595867, 39307.89580009271061, 28729.085735721942674, 5226.495278852545925,
]
_AS241_INTER_NUM = [
    1.42343711074968357734, 4.6303378461565452959, 5.7694972214606914055, 3.64784832476320460504,
    1.27045825245236838258, 0.24178072517745061177, 0.0227238449892691845833,
    7.7454501427834140764e-4,
]
_AS241_INTER_DEN = [
    1.0, 2.05319162663775882187, 1.6763848301838038494, 0.68976733498510000455,
    0.14810397642748007459, 0.0151986665636164571966, 5.475938084995344946e-4,
    1.05075007164441684324e-9,
]
_AS241_TAIL_NUM = [
    6.6579046435011037772, 5.4637849111641143699, 1.7848265399172913358, 0.29656057182850489123,
    0.026532189526576123093, 0.0012426609473880784386, 2.71155556874348757815e-5,
    2.01033439929228813265e-7,
]
_AS241_TAIL_DEN = [
    1.0, 0.59983220655588793769, 0.13692988092273580531, 0.0148753612908506148525,
    7.868691311456132591e-4, 1.8463183175100546818e-5, 1.4215117583164458887e-7,
    2.04426310338993978564e-15,
]


def _poly(coefs, r: Column) -> Column:
    acc = F.lit(coefs[-1])
    for a in reversed(coefs[:-1]):
        acc = acc * r + F.lit(a)
    return acc


def inverse_normal_cdf(p) -> Column:
    """Standard normal quantile of ``p`` in (0, 1), as a column expression (AS 241)."""
    p = _col(p)
    q = p - F.lit(0.5)
    r_central = F.lit(0.180625) - q * q
    central = q * _poly(_AS241_CENTRAL_NUM, r_central) / _poly(_AS241_CENTRAL_DEN, r_central)
    tail_p = F.when(q <= 0, p).otherwise(F.lit(1.0) - p)
    r = F.sqrt(-F.log(tail_p))
    r1 = r - F.lit(1.6)
    r2 = r - F.lit(5.0)
    inter = _poly(_AS241_INTER_NUM, r1) / _poly(_AS241_INTER_DEN, r1)
    tail = _poly(_AS241_TAIL_NUM, r2) / _poly(_AS241_TAIL_DEN, r2)
    magnitude = F.when(r <= 5.0, inter).otherwise(tail)
    outer = F.when(q < 0, -magnitude).otherwise(magnitude)
    return (
        F.when(p.isNull() | (p <= 0) | (p >= 1), F.lit(None).cast("double"))
        .when(F.abs(q) <= 0.425, central)
        .otherwise(outer)
    )


def json_object(text: str | Column, fields: Sequence[str], *, allow_nan: bool = False) -> Column:
    """The named fields of a JSON object as text, in a struct; NULL unless the text is one complete object.

    Text after the object makes it incomplete.  Names match exactly; of a repeated name the last
    value counts.  Numbers, words and nested values come as they are written.
    """
    body = F.col(text) if isinstance(text, str) else text
    kind = "array<struct<" + ",".join(f"`{f}`:string" for f in fields) + ">>"
    # Only inside a list, and before a further object, does the parser look at all that follows the body.
    options = {"allowNonNumericNumbers": str(allow_nan).lower(), "allowSingleQuotes": "false"}
    items = F.from_json(F.concat(F.lit("["), body, F.lit(",{}]")), kind, options)
    return F.when(F.size(items) == 2, items[0])
