"""Column builders: scalar expressions evaluated inside the JVM.

Each returns a ``Column`` so callers compose them in ``select``/``withColumn``
and keep the whole projection inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.schemas import FUNDAMENTAL_KEYS

# Leading/trailing white space in the Unicode sense: Java's \s under (?U).
_LEADING_SPACE = r"(?U)^\s+"
_TRAILING_SPACE = r"(?U)\s+$"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL; every other value (infinities included) is kept."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast(T.DoubleType())).otherwise(c)


def truncate_to_millis(c) -> Column:
    """Drop sub-millisecond precision from a timestamp."""
    return F.date_trunc("millisecond", col(c))


def utc_text(c) -> Column:
    """Render an instant as ``yyyy-MM-dd HH:mm:ss`` in UTC (session zone is UTC)."""
    return F.date_format(col(c), "yyyy-MM-dd HH:mm:ss")


def utc_day(c) -> Column:
    """Calendar day of an instant in UTC, independent of the session zone."""
    micros = F.unix_micros(col(c))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def local_day(c, zone) -> Column:
    """Calendar day of an instant in the given time zone (a column or name)."""
    zone = F.lit(zone) if isinstance(zone, str) else zone
    return utc_day(F.from_utc_timestamp(col(c), zone))


def text_to_day(c) -> Column:
    """The calendar day at the start of a ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.to_date(F.substring(col(c), 1, 10), "yyyy-MM-dd")


def run_date_to_day(c) -> Column:
    """Parse a ``yyyyMMdd`` run key into a DATE."""
    return F.to_date(col(c), "yyyyMMdd")


def format_run_date(c) -> Column:
    """The ``yyyyMMdd`` snapshot key of a DATE."""
    return F.date_format(col(c), "yyyyMMdd")


def exchange_zone(ticker) -> Column:
    """Listing exchange's time zone from the symbol suffix."""
    t = col(ticker)
    return (F.when(t.endswith(".T"), F.lit("Asia/Tokyo"))
            .when(t.endswith(".L"), F.lit("Europe/London"))
            .otherwise(F.lit("America/New_York")))


def strip_space(c) -> Column:
    """Remove leading and trailing Unicode white space (newlines, no-break spaces)."""
    return F.regexp_replace(F.regexp_replace(col(c), _LEADING_SPACE, ""), _TRAILING_SPACE, "")


def normalize_symbol(c) -> Column:
    """A typed symbol as a ticker: surrounding white space removed, upper case."""
    return F.upper(strip_space(c))


def strip_rank_prefix(c) -> Column:
    """Keep what follows the last ``". "`` (the whole text when there is none)."""
    return F.substring_index(col(c), ". ", -1)


FUNDAMENTALS_JSON_SCHEMA = T.StructType(
    [T.StructField(key, T.DoubleType(), True) for key, _ in FUNDAMENTAL_KEYS]
)


def parse_fundamentals(info) -> list[Column]:
    """The seven used fundamentals of a provider payload as DOUBLE columns.

    The payload is JSON with the provider's non-strict numbers: bare ``NaN``
    becomes NULL, ``Infinity``/``-Infinity`` stay infinite, absent keys, JSON
    null and non-numeric values give NULL. Other keys are ignored.
    """
    text = col(info)
    parsed = F.from_json(text, FUNDAMENTALS_JSON_SCHEMA, {"allowNonNumericNumbers": "true"})
    # The reader also turns the quoted strings "Infinity" / "-Infinity" into
    # numbers; a string is not a number. Only an infinite result can come from
    # such a string, so the text is searched only then (AND short-circuits).
    def value(key):
        v = parsed[key]
        quoted = (F.abs(v) == F.lit(float("inf"))) & text.rlike(f'"{key}"\\s*:\\s*"')
        return F.when(quoted, F.lit(None).cast(T.DoubleType())).otherwise(nan_to_null(v))
    return [value(key).alias(name) for key, name in FUNDAMENTAL_KEYS]


def positive_part(c) -> Column:
    """``c`` when positive, else 0.0; NULL gives 0.0 and the result is never -0.0."""
    c = col(c)
    return F.when(c > 0, c).otherwise(F.lit(0.0))


def relative_strength(avg_gain, avg_loss) -> Column:
    """Mean gain over mean loss, or the mean gain itself when the loss is 0."""
    g, l = col(avg_gain), col(avg_loss)
    return F.when(l == 0, g).otherwise(g / l)


def rsi_from_rs(rs) -> Column:
    return F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + col(rs))
