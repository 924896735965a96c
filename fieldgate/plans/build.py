"""Writing dataflow specs in Python: each function returns one part of the document."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from fieldgate.plans.spec import ADD_FIELDS, VALIDATE


def check(name: str, source: str, rules: Iterable[tuple[str, Sequence[str]]]) -> dict:
    """A step that splits `source` into NAME_ok and NAME_ko."""
    entries = [{"field": field, "validations": list(names)} for field, names in rules]
    return {"name": name, "type": VALIDATE, "params": {"input": source, "validations": entries}}


def stamp(name: str, source: str, field: str = "dt") -> dict:
    """A step that adds the run time to `source`."""
    return {"name": name, "type": ADD_FIELDS, "params": {"input": source, "addFields": [{"name": field, "function": "current_timestamp"}]}}


def to_topics(name: str, source: str, *topics: str) -> dict:
    return {"name": name, "input": source, "format": "KAFKA", "topics": list(topics)}


def to_folders(name: str, source: str, *paths: str) -> dict:
    return {"name": name, "input": source, "format": "JSON", "paths": list(paths), "saveMode": "OVERWRITE"}


def checked_intake(source: str, rules: Iterable[tuple[str, Sequence[str]]], topic: str, discards: str) -> tuple[list[dict], list[dict]]:
    """Steps and sinks that publish the valid records of `source`, stamped, and replace a folder by the rejected ones.

    Their names start with that of the source, so one dataflow can hold several.
    """
    steps = [check(f"{source}_checks", source, rules), stamp(f"{source}_stamped", f"{source}_checks_ok")]
    return steps, [to_topics(f"{source}-valid", f"{source}_stamped", topic), to_folders(f"{source}-rejects", f"{source}_checks_ko", discards)]


def intake_spec(name: str, landing: str, rules: Iterable[tuple[str, Sequence[str]]], topic: str, discards: str) -> dict:
    """A whole spec: `checked_intake` of one landing folder."""
    steps, sinks = checked_intake("landed", rules, topic, discards)
    source = {"name": "landed", "path": landing, "format": "JSON"}
    return {"dataflows": [{"name": name, "sources": [source], "transformations": steps, "sinks": sinks}]}
