"""validate_fields: split a dataset into valid rows and rejected rows with reasons.

The valid branch keeps the input columns unchanged.  The rejected branch
keeps them and appends (or resets) `failed_validations`, the ordered list of
(field, error) the row breaks.  Both branches derive from the same check
list, are narrow (no shuffle) and filter on a boolean that is never NULL, so
together they hold every input row exactly once.

Operators never cache: a caller that sends both branches to sinks persists
the parent (the dataflow runner does).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldgate.functions.rules import (
    ERROR_COLUMN,
    any_violation,
    compile_checks,
    violations_column,
)


@dataclass(frozen=True)
class Validation:
    """Both branches of one validation step."""

    ok: DataFrame
    ko: DataFrame


def _without_errors(df: DataFrame) -> DataFrame:
    present = [c for c in df.columns if c.lower() == ERROR_COLUMN]
    return df.drop(*present) if present else df


def validate(df: DataFrame, entries: Iterable, strict: bool = True) -> Validation:
    """Apply a rule list; return the valid and the rejected branch.

    An earlier failed_validations column is replaced on the rejected branch and
    dropped from the valid one, so revalidating rejects never accumulates errors.
    """
    checks = compile_checks(df.schema, entries, strict=strict)
    bad = any_violation(checks)
    ok = _without_errors(df.filter(~bad))
    ko = df.filter(bad).withColumn(ERROR_COLUMN, violations_column(checks))
    return Validation(ok, ko)


def with_violations(df: DataFrame, entries: Iterable, strict: bool = True) -> DataFrame:
    """Every input row with its (possibly empty) violation list."""
    checks = compile_checks(df.schema, entries, strict=strict)
    return df.withColumn(ERROR_COLUMN, violations_column(checks))


def with_route(df: DataFrame, entries: Iterable, strict: bool = True) -> DataFrame:
    """Every input row with route 'ok'/'ko' and its violation list."""
    checks = compile_checks(df.schema, entries, strict=strict)
    return df.withColumn("route", F.when(any_violation(checks), "ko").otherwise("ok")).withColumn(
        ERROR_COLUMN, violations_column(checks)
    )


def explode_violations(df: DataFrame, *keep: str) -> DataFrame:
    """One row per violation: the kept columns, pos (0-based), field and error."""
    return df.select(*keep, F.posexplode(ERROR_COLUMN).alias("pos", "v")).select(
        *keep, F.col("pos").cast("int").alias("pos"), F.col("v.field").alias("field"), F.col("v.error").alias("error")
    )


def collect_errors(df: DataFrame, entries: Iterable, *keep: str, strict: bool = True) -> DataFrame:
    """Every violation of every rejected row, in rule order."""
    return explode_violations(validate(df, entries, strict=strict).ko, *keep)


def violation_total_columns(schema, entries: Iterable, strict: bool = True) -> list:
    """Aggregate expressions of a validation reconciliation (see violation_totals)."""
    checks = compile_checks(schema, entries, strict=strict)
    bad = any_violation(checks)
    pairs: list[tuple[str, str]] = []
    for c in checks:
        if (c.field, c.error) not in pairs:
            pairs.append((c.field, c.error))
    per_pair = []
    for field, error in pairs:
        n = sum(
            (F.count_if(c.predicate) for c in checks if (c.field, c.error) == (field, error)),
            F.lit(0).cast("long"),
        )
        per_pair.append(F.struct(F.lit(field).alias("field"), F.lit(error).alias("error"), n.alias("violations")))
    total = sum((F.count_if(c.predicate) for c in checks), F.lit(0).cast("long"))
    by_rule = F.array(*per_pair) if per_pair else F.array().cast("array<struct<field:string,error:string,violations:bigint>>")
    return [
        F.count(F.lit(1)).alias("records"),
        F.count_if(~bad).alias("valid"),
        F.count_if(bad).alias("rejected"),
        total.alias("violations"),
        by_rule.alias("by_rule"),
    ]


def violation_totals(df: DataFrame, entries: Iterable, strict: bool = True) -> DataFrame:
    """One-row reconciliation of a validation, in a single aggregate.

    Columns: records, valid, rejected, violations, and by_rule, the list of
    (field, error, violations) per check in rule order (a repeated check
    appears once with its total).  valid + rejected always equals records.
    """
    return df.agg(*violation_total_columns(df.schema, entries, strict=strict))
