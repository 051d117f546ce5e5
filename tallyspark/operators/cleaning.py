"""Row filters and strict typed casts for raw text columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.sources.specs import DATE, DEC, DECIMAL, INT, STRING

# Whole values of the typed columns; spaces may surround them.
_SHAPES = {DATE: r"^ *[0-9]{4}-[0-9]{2}-[0-9]{2} *$", INT: r"^ *[+-]?[0-9]+ *$",
           DEC: r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *$"}
_TARGETS = {DATE: T.DateType(), INT: T.IntegerType(), DEC: DECIMAL}


def is_filled(col: Column) -> Column:
    """True when the raw text is neither NULL nor ''; a lone space is filled."""
    return col.isNotNull() & (col != F.lit(""))


def require_non_blank(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep rows whose raw text in every listed column is filled.

    Applied to the raw text before any cast, so the predicate pushes into
    the Parquet scan.
    """
    cond = None
    for name in columns:
        part = is_filled(F.col(name))
        cond = part if cond is None else cond & part
    return df if cond is None else df.filter(cond)


def _fail(name: str, raw: Column, kind: str) -> Column:
    return F.raise_error(F.concat(F.lit(f"malformed {kind} in column {name}: '"),
                                  raw, F.lit("'")))


def strict_cast(raw: Column, kind: str, name: str) -> Column:
    """Cast raw text to a silver type: '' and NULL give NULL, bad text fails.

    The check does not depend on the session's ANSI setting: a value that
    does not parse raises an error that fails the job.  Dates must have the
    ``yyyy-MM-dd`` shape, because Spark would otherwise read '2024' as a
    date.  Each value is parsed once: the failure stands in for a missing result.
    """
    if kind == STRING:
        return raw
    target = _TARGETS[kind]
    parsed = raw.try_cast(target)
    if kind == DATE:
        parsed = F.when(raw.rlike(_SHAPES[DATE]), parsed)
    return F.when(is_filled(raw), F.coalesce(parsed, _fail(name, raw, kind).cast(target)))


def cast_columns(df: DataFrame, types: Sequence[tuple[str, str]],
                 blank_is_null: Iterable[str] = ()) -> DataFrame:
    """Cast each ``(name, kind)`` column; other columns pass through.

    Text columns keep '' unless listed in ``blank_is_null``.
    """
    nullify = set(blank_is_null)
    kinds = dict(types)
    out = []
    for name in df.columns:
        kind = kinds.get(name, STRING)
        col = F.col(name)
        if kind != STRING:
            col = strict_cast(col, kind, name)
        elif name in nullify:
            col = F.nullif(col, F.lit(""))
        out.append(col.alias(name))
    return df.select(*out)


def is_malformed(raw: Column, kind: str) -> Column:
    """True for filled text that is no value of its column's type; never for text columns."""
    if kind == STRING:
        return F.lit(False)
    return is_filled(raw) & (raw.try_cast(_TARGETS[kind]).isNull() | ~raw.rlike(_SHAPES[kind]))


def column_faults(columns: Sequence[tuple[str, str]], required: Iterable[str]) -> Column:
    """The faults of a raw row: an array of (column_name, reason, value)."""
    kinds, required = dict(columns), set(required)

    def fault(name: str, reason: str, holds: Column) -> Column:
        return F.when(holds, F.struct(F.lit(name).alias("column_name"), F.lit(reason).alias("reason"),
                                      F.col(name).alias("value")))

    found = [fault(name, "missing", ~is_filled(F.col(name))) for name in kinds if name in required]
    found += [fault(name, "malformed", is_malformed(F.col(name), kind)) for name, kind in columns if kind != STRING]
    return F.filter(F.array(*found), lambda f: f.isNotNull())


def is_sound(columns: Sequence[tuple[str, str]], required: Iterable[str]) -> Column:
    """True for a raw row without any of the ``column_faults``."""
    names = {name for name, _ in columns}
    sound = F.lit(True)
    for name in required:
        sound = sound & is_filled(F.col(name)) if name in names else sound
    for name, kind in columns:
        sound = sound & ~is_malformed(F.col(name), kind) if kind != STRING else sound
    return sound


def rejected_rows(df: DataFrame, types: Sequence[tuple[str, str]],
                  name: str = "rejected_columns") -> DataFrame:
    """Rows holding text that ``cast_columns`` would reject, for quarantine.

    The strict casts fail the whole job on such a value; this lists the
    offending rows instead, with the names of the columns that failed.
    """
    checks = [F.when(is_malformed(F.col(column), kind), F.lit(column)) for column, kind in types if kind != STRING]
    if not checks:
        return df.limit(0).withColumn(name, F.array().cast("array<string>"))
    failed = F.filter(F.array(*checks), lambda c: c.isNotNull())
    return df.withColumn(name, failed).filter(F.size(name) > 0)
