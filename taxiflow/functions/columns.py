"""Small `Column` builders.

Everything here returns a Spark `Column`, so it stays inside whole-stage
codegen; nothing evaluates in Python.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

# Time periods of a business hour, as (label, hours).  Hours outside every
# list, and a NULL hour, are "shoulder".
PERIOD_HOURS = (
    ("night", (22, 23, 0, 1, 2, 3, 4, 5)),
    ("morning_peak", (7, 8, 9)),
    ("daytime", (10, 11, 12, 13, 14, 15, 16)),
    ("evening_peak", (17, 18, 19)),
)
SHOULDER = "shoulder"
# Every period label, in alphabetical order (the tie-break order of
# "most frequent period").
PERIOD_LABELS_ALPHABETICAL = ("daytime", "evening_peak", "morning_peak", "night", "shoulder")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def num(value: float) -> str:
    """A number as a Spark SQL double literal (a bare 2.89 would be a decimal)."""
    return f"{float(value)!r}D"


def text(value: str) -> str:
    """A string as a Spark SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def safe_div(a: str | Column, b: str | Column) -> Column:
    """a / b as a double, NULL when b is 0 or NULL.

    Strings are SQL expressions (a column name is one); they are parsed once
    on the JVM side, which is far cheaper than building the expression call by
    call from Python.
    """
    if isinstance(a, str) and isinstance(b, str):
        return F.expr(f"try_divide(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE))")
    return F.try_divide(col(a).cast("double"), col(b).cast("double"))


def bands(x: str | Column, cuts: Sequence[float], labels: Sequence[str]) -> Column:
    """`x < cuts[0]` -> labels[0], ... otherwise labels[-1].

    A NULL `x` falls through to the last label, like SQL's ELSE branch; wrap
    the call in `F.when(x.isNotNull(), ...)` when NULL must stay NULL.
    """
    assert len(labels) == len(cuts) + 1
    if isinstance(x, str):
        return F.expr(bands_sql(x, cuts, labels, "<"))
    x = col(x)
    out = F.when(x < F.lit(cuts[0]), F.lit(labels[0]))
    for cut, label in zip(cuts[1:], labels[1:-1]):
        out = out.when(x < F.lit(cut), F.lit(label))
    return out.otherwise(F.lit(labels[-1]))


def bands_sql(x: str, cuts: Sequence[float], labels: Sequence[str], op: str) -> str:
    """CASE expression of `bands` / `bands_down` over SQL expression `x`."""
    whens = " ".join(f"WHEN {x} {op} {num(c)} THEN {text(lbl)}" for c, lbl in zip(cuts, labels))
    return f"CASE {whens} ELSE {text(labels[-1])} END"


def bands_down(x: str | Column, cuts: Sequence[float], labels: Sequence[str]) -> Column:
    """`x >= cuts[0]` -> labels[0], ... otherwise labels[-1] (cuts descending)."""
    assert len(labels) == len(cuts) + 1
    if isinstance(x, str):
        return F.expr(bands_sql(x, cuts, labels, ">="))
    x = col(x)
    out = F.when(x >= F.lit(cuts[0]), F.lit(labels[0]))
    for cut, label in zip(cuts[1:], labels[1:-1]):
        out = out.when(x >= F.lit(cut), F.lit(label))
    return out.otherwise(F.lit(labels[-1]))


def first_match(rules: Sequence[tuple[Column, str]], default: str | None) -> Column:
    """First rule whose condition is true gives the label, else `default`."""
    cond, label = rules[0]
    out = F.when(cond, F.lit(label))
    for cond, label in rules[1:]:
        out = out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default))


def join_reasons(flags: Sequence[tuple[Column, str]], sep: str = ";") -> Column:
    """Labels of the true flags in order, each once, joined; NULL if none.

    Most rows have none, so labels are put together only where a flag is true.
    """
    parts = [F.when(flag, F.lit(label)) for flag, label in flags]
    arr = F.array_distinct(F.array_compact(F.array(*parts)))
    return F.when(reduce(or_, [flag for flag, _ in flags]), F.array_join(arr, sep))


def join_reasons_sql(flags: Sequence[tuple[str, str]], sep: str = ";") -> str:
    """SQL of `join_reasons` for conditions given as SQL expressions."""
    parts = ", ".join(f"CASE WHEN {cond} THEN {text(label)} END" for cond, label in flags)
    some = " OR ".join(f"({cond})" for cond, _ in flags)
    return f"CASE WHEN {some} THEN array_join(array_distinct(array_compact(array({parts}))), {text(sep)}) END"


def business_hour(epoch_seconds: str | Column, time_zone: str) -> Column:
    """Wall-clock hour 0-23 of a UTC epoch in `time_zone`.

    Independent of the session time zone: shift the instant to the zone's
    wall clock, read it back as epoch seconds and take the hour arithmetically.
    """
    if isinstance(epoch_seconds, str):
        return F.expr(business_hour_sql(epoch_seconds, time_zone))
    ts = F.timestamp_seconds(col(epoch_seconds))
    local_secs = F.unix_seconds(F.from_utc_timestamp(ts, time_zone))
    return F.pmod(F.floor(local_secs / F.lit(3600)), F.lit(24)).cast("int")


def business_hour_sql(epoch_seconds: str, time_zone: str) -> str:
    """SQL of `business_hour` over the SQL expression `epoch_seconds`."""
    local = f"unix_seconds(from_utc_timestamp(timestamp_seconds({epoch_seconds}), {text(time_zone)}))"
    return f"CAST(pmod(floor({local} / 3600), 24) AS INT)"


def period_of_hour(hour: str | Column) -> Column:
    """Time period label of a business hour; NULL and unlisted hours are shoulder."""
    if isinstance(hour, str):
        return F.expr(period_sql(hour))
    h = col(hour)
    rules = [(h.isin(*hours), label) for label, hours in PERIOD_HOURS]
    return first_match(rules, SHOULDER)


def period_sql(hour: str) -> str:
    """SQL of `period_of_hour` over the SQL expression `hour`."""
    whens = " ".join(
        f"WHEN {hour} IN ({', '.join(str(h) for h in hours)}) THEN {text(label)}" for label, hours in PERIOD_HOURS
    )
    return f"CASE {whens} ELSE {text(SHOULDER)} END"


def haversine_sql(lon1: str, lat1: str, lon2: str, lat2: str, radius_km: float) -> str:
    """SQL of the great-circle distance in km between two points given in degrees."""
    a = (
        f"pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2}))"
        f" * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)"
    )
    return f"{num(2.0 * radius_km)} * asin(sqrt({a}))"


def haversine_km(lon1: str, lat1: str, lon2: str, lat2: str, radius_km: float) -> Column:
    """Great-circle distance in km between two points given in degrees by columns or SQL."""
    return F.expr(haversine_sql(lon1, lat1, lon2, lat2, radius_km))


def tie_average_pct_rank(x: str | Column, partition: Sequence[str]) -> Column:
    """Ascending percentile rank with ties averaged: mean 1-based rank / n.

    Values 1, 2, 2, 5 give 0.25, 0.625, 0.625, 1.  The lowest position of a
    tie is `rank()`, the highest is the count of rows <= the value.
    """
    if isinstance(x, str):
        part = ", ".join(partition)
        low = f"rank() OVER (PARTITION BY {part} ORDER BY {x})"
        high = f"count(1) OVER (PARTITION BY {part} ORDER BY {x} RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
        n = f"count(1) OVER (PARTITION BY {part})"
        return F.expr(f"CAST({low} + {high} AS DOUBLE) / 2.0D / CAST({n} AS DOUBLE)")
    x = col(x)
    ordered = Window.partitionBy(*partition).orderBy(x.asc())
    upto = ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy(*partition)
    low = F.rank().over(ordered)
    high = F.count(F.lit(1)).over(upto)
    return (low + high).cast("double") / F.lit(2.0) / F.count(F.lit(1)).over(total)
