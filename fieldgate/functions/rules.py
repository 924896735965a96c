"""Field rules.

A rule turns one field of a DataFrame into a predicate that is true when the
row violates the rule.  Every predicate is built to be true or false, never
NULL, so "has a violation" and "has none" split the input exactly in two.

Only two rules exist, and their names and messages are part of the output
of every validation: consumers of rejected rows match on them.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    
    
    DataType,
    StringType,
    StructField,
    StructType,
)

# Rule names accepted in a rule list, exactly as written (case matters).
NOT_NULL = "notNull"
NOT_EMPTY = "notEmpty"

# Error text each rule writes into failed_validations.
NULL_ERROR = "Field cannot be null"
EMPTY_ERROR = "Field cannot be empty"

# Inside one field entry, notEmpty is tested before notNull.
RULE_ORDER = (NOT_EMPTY, NOT_NULL)
RULE_ERRORS = {NOT_EMPTY: EMPTY_ERROR, NOT_NULL: NULL_ERROR}

ERROR_COLUMN = "failed_validations"
VIOLATION_STRUCT = StructType(
    [StructField("field", StringType(), True), StructField("error", StringType(), True)]
)
VIOLATIONS_TYPE = ArrayType(VIOLATION_STRUCT, True)


class RuleError(ValueError):
    """A rule list cannot be applied to the given data."""


@dataclass(frozen=True)
class FieldRules:
    """One entry of a rule list: a field name and the rule names for it."""

    field: str
    rules: tuple[str, ...]

    @staticmethod
    def of(entry: "FieldRules | Mapping | Sequence") -> "FieldRules":
        """From a spec entry {field, validations}, a (field, rules) pair or a FieldRules."""
        if isinstance(entry, FieldRules):
            return entry
        if isinstance(entry, Mapping):
            rules = entry.get("validations", entry.get("rules")) or ()
            return FieldRules(str(entry["field"]), tuple(rules))
        field, rules = entry
        return FieldRules(str(field), tuple(rules or ()))


@dataclass(frozen=True)
class Check:
    """One rule bound to one field: the message to emit and when to emit it."""

    field: str
    rule: str
    error: str
    predicate: Column


def normalize_entries(entries: Iterable) -> list[FieldRules]:
    return [FieldRules.of(e) for e in (entries or ())]


def _split_name(name: str) -> list[str]:
    # A dot reaches into a struct; a backticked part is a literal name.
    parts, buf, quoted = [], [], False
    for ch in name:
        if ch == "`":
            quoted = not quoted
        elif ch == "." and not quoted:
            parts.append("".join(buf))
            buf = []
        else:
            buf.append(ch)
    parts.append("".join(buf))
    return parts


def resolve_field(schema: StructType, name: str) -> tuple[Column, DataType]:
    """Column and type of a (possibly dotted) field, matching names ignoring case.

    A NULL parent struct yields NULL for the nested field.  A field absent
    from the schema raises RuleError with the available names.
    """
    parts = _split_name(name)
    dtype: DataType = schema
    column: Column | None = None
    for part in parts:
        if not isinstance(dtype, StructType):
            raise RuleError(f"field {name!r}: {part!r} is not inside a struct")
        matches = [f for f in dtype.fields if f.name == part] or [
            f for f in dtype.fields if f.name.lower() == part.lower()
        ]
        if not matches:
            known = ", ".join(f.name for f in dtype.fields)
            raise RuleError(f"field {name!r} is not in the data (columns: {known})")
        fld = matches[0]
        quoted = "`" + fld.name.replace("`", "``") + "`"
        column = F.col(quoted) if column is None else column.getField(fld.name)
        dtype = fld.dataType
    assert column is not None
    return column, dtype


def rule_predicate(rule: str, column: Column, dtype: DataType, field: str) -> Column | None:
    """Predicate that flags a violation of `rule`, or None when it can never fire."""
    if rule == NOT_NULL:
        return column.isNull()
    if rule == NOT_EMPTY:
        if isinstance(dtype, StringType):
            return column.eqNullSafe(F.lit(""))
        return None  # only text can be the empty string
    raise RuleError(f"unknown rule {rule!r}")


def compile_checks(schema: StructType, entries: Iterable, strict: bool = True) -> list[Check]:
    """Bind a rule list to a schema, in entry order.

    Within an entry notEmpty comes before notNull and each rule counts once
    however often it is named; a repeated entry repeats its checks.  Unknown
    rule names raise unless strict is False, in which case they are skipped.
    """
    checks: list[Check] = []
    for entry in normalize_entries(entries):
        named = set(entry.rules)
        unknown = sorted(named - set(RULE_ORDER))
        if unknown and strict:
            raise RuleError(f"field {entry.field!r}: unknown rule(s) {unknown}; known: {list(RULE_ORDER)}")
        effective = [r for r in RULE_ORDER if r in named]
        if not effective:
            continue
        column, dtype = resolve_field(schema, entry.field)
        for rule in effective:
            predicate = rule_predicate(rule, column, dtype, entry.field)
            if predicate is not None:
                checks.append(Check(entry.field, rule, RULE_ERRORS[rule], predicate))
    return checks


def empty_violations() -> Column:
    return F.array().cast(VIOLATIONS_TYPE)


def violation_literal(field: str, error: str) -> Column:
    return F.struct(F.lit(field).alias("field"), F.lit(error).alias("error"))


def violations_column(checks: Sequence[Check]) -> Column:
    """The ordered list of (field, error) a row breaks; empty when it breaks none.

    One flat concat of per-check arrays keeps the whole list inside one
    projection and inside whole-stage code generation.
    """
    if not checks:
        return empty_violations()
    parts = [
        F.when(c.predicate, F.array(violation_literal(c.field, c.error))).otherwise(empty_violations())
        for c in checks
    ]
    return F.concat(*parts) if len(parts) > 1 else parts[0]


def any_violation(checks: Sequence[Check]) -> Column:
    """True iff some check fires; a balanced OR keeps deep rule lists shallow."""
    preds = [c.predicate for c in checks]
    if not preds:
        return F.lit(False)
    while len(preds) > 1:
        nxt = [preds[i] | preds[i + 1] for i in range(0, len(preds) - 1, 2)]
        if len(preds) % 2:
            nxt.append(preds[-1])
        preds = nxt
    return preds[0]
