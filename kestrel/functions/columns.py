"""Column expressions shared by the jobs. All run inside the JVM (no Python
per row) so they stay within whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def dsum(col: str | Column) -> Column:
    """Sum of a column as doubles (null when all inputs are null)."""
    return F.sum(_c(col).cast("double"))


def sum_present(*cols: str) -> Column:
    """Sum of a row's non-null values as a double, null without any."""
    return F.aggregate(F.array_compact(F.array(*[F.col(c).cast("double") for c in cols])), F.lit(None).cast("double"),
                       lambda total, x: F.coalesce(total + x, x))


def tumble_start(ts: str | Column, size: int, offset: int = 0) -> Column:
    """Start of the epoch-aligned tumbling window of length ``size`` holding ``ts``."""
    t = _c(ts)
    return t - F.pmod(t - F.lit(offset), F.lit(size))


def window_starts(ts: str | Column, size: int, slide: int, offset: int = 0) -> Column:
    """Array of the starts of the ``ceil(size / slide)`` windows ``[start,
    start + size)``, start a multiple of ``slide`` (plus offset), ending after
    ``ts``: the latest start at or before ``ts`` and the ones before it.
    Built from plain expressions (no lambdas), so it stays in generated
    code. When size is not a multiple of slide, or slide > size (sampled
    windows), some of these windows do not contain ``ts``: keep only starts
    with ``start + size > ts`` after exploding (see :func:`covers`)."""
    t = _c(ts)
    base = t - F.pmod(t - F.lit(offset), F.lit(slide))
    k = -(-size // slide)
    return F.array(*[base - F.lit(i * slide) for i in range(k)])


def covers(start: str | Column, ts: str | Column, size: int, slide: int) -> Column | None:
    """Filter keeping windows that contain ``ts``; None when every window
    produced by :func:`window_starts` does (size a multiple of slide)."""
    if size % slide == 0:
        return None
    return _c(start) + F.lit(size) > _c(ts)


# Word separators of the text files: space, comma and tab.
WORD_SEPARATORS = "[ ,\t]+"


def words(line: str | Column) -> Column:
    """Array of the words of a line: maximal runs of characters other than
    space, comma and tab. Leading and trailing separators are stripped before
    splitting, so the only empty element possible is the single one of a line
    without words: drop it after exploding with ``word != ''`` (positions of
    real words are unaffected). No lambda, so it stays in generated code."""
    edges = "^" + WORD_SEPARATORS + "|" + WORD_SEPARATORS + "\\z"
    return F.split(F.regexp_replace(_c(line), edges, ""), WORD_SEPARATORS)


def split_nonempty(col: str | Column, sep: str) -> Column:
    """Split on a literal separator and drop empty pieces."""
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
    return F.filter(F.split(_c(col), pattern), lambda w: F.length(w) > 0)


# The classic 32-bit string hash as Spark SQL: h = 31 * h + unit over the
# UTF-16 code units of the string (read from its UTF-16BE hex form, four hex
# digits per unit), wrapped to signed 32 bits after every step, then
# multiplied by a factor and wrapped again. 64-bit arithmetic plus pmod keeps
# it exact under ANSI mode.
STRING_HASH_SQL = (
    "CAST(pmod(aggregate("
    "transform(sequence(1, length(hex(encode({s}, 'UTF-16BE'))) DIV 4), "
    "i -> CAST(conv(substring(hex(encode({s}, 'UTF-16BE')), i * 4 - 3, 4), 16, 10) AS BIGINT)), "
    "0L, (h, u) -> pmod(h * 31 + u + 2147483648, 4294967296) - 2147483648, "
    "h -> h) * {factor} + 2147483648, 4294967296) - 2147483648 AS INT)"
)


def string_hash(col: str, factor: int = 1) -> Column:
    """Column form of :data:`STRING_HASH_SQL` for a string column name.
    Empty strings hash to 0; null stays null."""
    e = STRING_HASH_SQL.format(s=f"`{col}`", factor=int(factor))
    return F.when(F.col(col) == "", F.lit(0)).otherwise(F.expr(e))


# A sensor text line: id, ts (digits) and temperature (optionally signed
# decimal), separated by commas, with white space allowed around fields.
_TRIM = "^\\s+|\\s+$"
TS_DIGITS = "^[0-9]+$"
SIGNED_DECIMAL = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$"
# Epoch values below this are seconds; larger ones are milliseconds.
SECONDS_LIMIT = 10 ** 11


def strip(col: str | Column) -> Column:
    return F.regexp_replace(_c(col), _TRIM, "")


def parse_reading(line: str | Column) -> Column:
    """Parse ``id,ts,temperature``; returns a struct (id, ts_raw, ts_ms,
    temperature, valid). ``valid`` is false for lines that do not parse."""
    parts = F.split(_c(line), ",", -1)
    n = F.size(parts)
    pid = strip(F.try_element_at(parts, F.lit(1)))
    pts = strip(F.try_element_at(parts, F.lit(2)))
    ptemp = strip(F.try_element_at(parts, F.lit(3)))
    ok = ((n == 3) & (F.length(pid) > 0) & pts.rlike(TS_DIGITS) & ptemp.rlike(SIGNED_DECIMAL)
          & pts.try_cast("long").isNotNull())
    ts_raw = F.when(ok, pts.try_cast("long"))
    ts_ms = F.when(ts_raw < F.lit(SECONDS_LIMIT), ts_raw * 1000).otherwise(ts_raw)
    temp = F.when(ok, ptemp.cast("double"))
    return F.struct(pid.alias("id"), ts_raw.alias("ts_raw"), ts_ms.alias("ts_ms"),
                    temp.alias("temperature"), F.coalesce(ok, F.lit(False)).alias("valid"))


def parse_lines(line: str | Column, schema: str, sep: str = ",") -> Column:
    """Delimited text to a typed struct (``schema`` as a DDL string); fields
    that do not parse become null."""
    return F.from_csv(_c(line), schema, {"sep": sep, "mode": "PERMISSIVE"})


def json_decode(col: str | Column, schema: str) -> Column:
    """JSON text to a typed struct (``schema`` as a DDL string)."""
    return F.from_json(_c(col), schema)


def json_encode(*cols: str) -> Column:
    """The named columns as one JSON object; nulls written as JSON null."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})


def processing_time() -> Column:
    """Wall-clock time of processing (fixed within a query or micro-batch)."""
    return F.current_timestamp()
