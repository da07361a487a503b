"""Text codecs of the probe wire format: epoch times and CSV fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal epoch: optional sign, digits, optional point, up to six
# fraction digits.  Anything else (exponents, NaN, words) is not a time.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]{0,6})?\z"


def epoch_text_to_ts(text: Column) -> Column:
    """Epoch seconds as text -> TIMESTAMP (microseconds), NULL when not plain."""
    dec = F.when(text.rlike(PLAIN_DECIMAL), text).try_cast("decimal(38,6)")
    micros = F.try_multiply(dec, F.lit(1000000)).try_cast("bigint")
    return F.timestamp_micros(micros)


def ts_to_epoch_text(ts: Column) -> Column:
    """TIMESTAMP -> epoch seconds with exactly six decimals."""
    micros = F.unix_micros(ts)
    size = F.abs(micros)
    secs, frac = F.floor(size / F.lit(1000000)).cast("bigint"), size % F.lit(1000000)
    return F.concat(F.when(micros < 0, "-").otherwise(""), secs.cast("string"), F.lit("."), F.lpad(frac.cast("string"), 6, "0"))


def binary_to_text(value: Column) -> Column:
    """Strict UTF-8 decode of a BINARY column; NULL for invalid bytes."""
    return F.try_validate_utf8(value.cast("string"))


# White space at either end of a field: ASCII and Unicode white space, plus the
# information separators that some readers also treat as space.
_EDGE_SPACE = "[\\s\\p{IsWhite_Space}\\x1c-\\x1f]"


def csv_quote(field: Column) -> Column:
    """Quote a field when it holds a comma, quote, line break or edge white space."""
    needs = (field.rlike('[,"\\r\\n]') | field.rlike("^" + _EDGE_SPACE)
             | field.rlike(_EDGE_SPACE + "\\z"))
    quoted = F.concat(F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(needs, quoted).otherwise(field)


# One CSV field at a time, each preceded by a comma (one is put before the
# line), so every match consumes input and an empty first or last field is
# kept: a quoted part (doubled quotes inside) with any text after its closing
# quote, or a run of non-commas.
_CSV_FIELD = ',("(?:[^"]|"")*+"[^,]*|[^,]*)'
_QUOTED_PART = '^"((?:[^"]|"")*+)"'


def csv_fields(text: Column) -> Column:
    """Split one CSV line into its fields, unquoting quoted ones; no trimming.

    Text after a closing quote is kept, appended to the unquoted value.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_CSV_FIELD), 1)

    def unquote(f: Column) -> Column:
        inner = F.regexp_replace(F.regexp_extract(f, _QUOTED_PART, 1), '""', '"')
        after = F.regexp_extract(f, _QUOTED_PART + "((?s:.*))\\z", 2)
        return F.when(f.rlike(_QUOTED_PART), F.concat(inner, after)).otherwise(f)

    return F.transform(raw, unquote)


MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour of ``ts``, whatever the session time zone."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of ``ts``, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))
