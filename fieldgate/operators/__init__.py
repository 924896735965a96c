"""DataFrame-in, DataFrame-out operators: validation, new fields, dedupe, quantiles."""

from fieldgate.operators.enrich import add_fields
from fieldgate.operators.validate import Validation, collect_errors, explode_violations, validate, with_route, with_violations

__all__ = ["Validation", "add_fields", "collect_errors", "explode_violations", "validate", "with_route", "with_violations"]
