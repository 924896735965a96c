"""Column-level building blocks: field rules, field functions and JSON text."""

from fieldgate.functions.jsontext import JSON_OPTIONS, row_to_json, to_messages
from fieldgate.functions.rules import (
    EMPTY_ERROR,
    ERROR_COLUMN,
    NOT_EMPTY,
    NOT_NULL,
    NULL_ERROR,
    VIOLATIONS_TYPE,
    Check,
    FieldRules,
    RuleError,
    any_violation,
    compile_checks,
    resolve_field,
    violations_column,
)
from fieldgate.functions.stamps import UnknownFunction, function_column, new_run_ts

__all__ = [
    "EMPTY_ERROR", "ERROR_COLUMN", "NOT_EMPTY", "NOT_NULL", "NULL_ERROR", "VIOLATIONS_TYPE",
    "Check", "FieldRules", "RuleError", "UnknownFunction", "JSON_OPTIONS",
    "any_violation", "compile_checks", "function_column", "new_run_ts", "resolve_field",
    "row_to_json", "to_messages", "violations_column",
]
