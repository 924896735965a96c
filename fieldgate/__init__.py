"""fieldgate: declarative batch and streaming intake with field validation on Spark.

Read JSON Lines files or topic messages, check fields against rules, split
rows into valid rows and rejected rows that carry their reasons, stamp the
run time, and deliver each result to JSON Lines folders or topics, from a
JSON dataflow spec or from plain DataFrame calls.
"""

from fieldgate.functions.rules import EMPTY_ERROR, NULL_ERROR, FieldRules, RuleError
from fieldgate.operators.enrich import add_fields
from fieldgate.operators.validate import Validation, validate

__all__ = ["EMPTY_ERROR", "NULL_ERROR", "FieldRules", "RuleError", "Validation", "add_fields", "validate"]
