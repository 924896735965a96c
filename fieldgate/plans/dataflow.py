"""Run dataflow specs as Spark jobs.

A run checks the whole spec first, fixes one run timestamp, and then runs
its dataflows in order.  For each dataflow it binds the sources under their
names, applies the steps in order (each reads a source or an earlier
output: `NAME_ok` / `NAME_ko` for validations, `NAME` for new fields) and
delivers every sink in order.  Sinks are not transactional: the first
failing write stops the run and earlier writes stay.

A source that feeds more than one write is stored in the shared folder for
the dataflow and removed at its end, so each source is read once per run.
The next dataflow binds its sources only after the previous one finished
writing, so it can read those files.
"""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldgate.functions.stamps import new_run_ts
from fieldgate.operators.enrich import add_fields
from fieldgate.operators.validate import validate
from fieldgate.plans.spec import ADD_FIELDS, VALIDATE, SkippableProblem, SpecError, parse_spec, spec_problems
from fieldgate.session import stored
from fieldgate.sinks.files import check_no_overlap, write_json_copies
from fieldgate.sinks.topics import TopicWriter, publish
from fieldgate.sources.json_lines import read_json_lines


@dataclass
class RunSettings:
    """Where a run reads and writes.

    storage_root is put before every spec path (a filesystem URI such as
    hdfs://namenode:8020 or a folder); mounts map spec path prefixes to
    other locations and take precedence.  topic_writer delivers topic sinks.
    provenance adds _file_name and _line_no to every record read.  With
    strict=False unknown rule names are skipped and a source that cannot be
    read is left unbound (a step or sink that uses it still fails).
    """

    storage_root: str = ""
    mounts: dict[str, str] = field(default_factory=dict)
    topic_writer: TopicWriter | None = None
    run_ts: datetime | None = None
    provenance: bool = False
    strict: bool = True

    def resolve(self, path: str) -> str:
        """The location of a spec path: a mounted prefix, else under storage_root."""
        for prefix in sorted(self.mounts, key=len, reverse=True):
            bare = prefix.rstrip("/")
            if path == bare or path.startswith(bare + "/"):
                return self.mounts[prefix].rstrip("/") + path[len(bare):]
        return self.storage_root.rstrip("/") + path


@dataclass
class Delivery:
    """One sink delivered by a run: where its input went, and how many records it had.

    `dataflow_pos` and `sink_pos` are the places in the spec's lists, from 0.
    """

    dataflow: str
    sink: str
    format: str
    input: str
    destinations: list[str] = field(default_factory=list)
    records: int = 0
    dataflow_pos: int = 0
    sink_pos: int = 0


class NoTopicWriter(ValueError):
    """The spec has a topic sink but the run has no topic writer."""


class UnboundName(KeyError):
    """A step or sink reads a name that no source or earlier step bound."""


def apply_steps(
    scope: dict[str, DataFrame], steps: list[dict] | None, run_ts: datetime | None, strict: bool = True
) -> dict[str, DataFrame]:
    """Apply steps in order, binding their outputs in `scope` (which is returned)."""
    for step in steps or []:
        params = step["params"]
        source = _lookup(scope, params["input"], step.get("name"))
        if step["type"] == VALIDATE:
            result = validate(source, params.get("validations") or [], strict=strict)
            scope[f"{step['name']}_ok"] = result.ok
            scope[f"{step['name']}_ko"] = result.ko
        elif step["type"] == ADD_FIELDS:
            scope[step["name"]] = add_fields(source, params.get("addFields") or [], run_ts)
        else:
            raise SpecError([f"unknown step type {step['type']!r}"])
    return scope


def _lookup(scope: dict[str, DataFrame], name: str, user: str | None) -> DataFrame:
    try:
        return scope[name]
    except KeyError:
        raise UnboundName(f"{user!r} reads {name!r}, which is not bound (bound: {sorted(scope)})") from None


def _writes_per_name(flow: dict) -> dict[str, int]:
    """How many writes each bound name feeds, through any later step."""
    parents: dict[str, str] = {}
    for step in flow.get("transformations") or []:
        outs = [f"{step['name']}_ok", f"{step['name']}_ko"] if step["type"] == VALIDATE else [step["name"]]
        for o in outs:
            parents[o] = step["params"]["input"]
    counts: dict[str, int] = {}
    for sink in flow.get("sinks") or []:
        n = 1 if sink.get("format") == "KAFKA" else len(sink.get("paths") or [])
        name = sink["input"]
        seen = set()
        while name is not None and name not in seen:
            seen.add(name)
            counts[name] = counts.get(name, 0) + n
            name = parents.get(name)
    return counts


def deliver_sinks(
    scope: dict[str, DataFrame],
    sinks: list[dict],
    settings: RunSettings,
    flow_name: str = "",
) -> list[Delivery]:
    """Deliver each sink in order; the first failing write stops the rest.

    Records are counted while they are written, so no sink's input is read twice.
    """
    deliveries = []
    for pos, sink in enumerate(sinks or []):
        counted = Observation()
        df = _lookup(scope, sink["input"], sink.get("name")).observe(counted, F.count(F.lit(1)).alias("records"))
        if sink["format"] == "KAFKA":
            if settings.topic_writer is None:
                raise NoTopicWriter(f"sink {sink.get('name')!r} needs a topic writer, and the run has none")
            publish(df, sink["topics"], settings.topic_writer)
            dest = list(sink["topics"])
        else:
            dest = [settings.resolve(p) for p in sink["paths"]]
            write_json_copies(df, dest)
        records = counted.get["records"] if dest else 0  # without a destination nothing was written
        deliveries.append(Delivery(flow_name, sink.get("name"), sink["format"], sink["input"], dest, records, sink_pos=pos))
    return deliveries


def run_dataflow(
    spark: SparkSession,
    flow: dict,
    settings: RunSettings,
    run_ts: datetime,
    bound: dict[str, DataFrame] | None = None,
) -> list[Delivery]:
    """Run one dataflow; `bound` supplies sources already read (such as a topic batch)."""
    bound = bound or {}
    scope: dict[str, DataFrame] = {}
    source_paths = []
    for src in flow["sources"]:
        if src["name"] in bound:
            scope[src["name"]] = bound[src["name"]]
            continue
        path = settings.resolve(src["path"])
        source_paths.append(path)
        if src.get("format") != "JSON" and not settings.strict:
            continue
        # an optional DDL schema on the source skips the inference pass over every line
        schema = StructType.fromDDL(src["schema"]) if src.get("schema") and isinstance(src["schema"], str) else None
        try:
            scope[src["name"]] = read_json_lines(
                spark, path, schema=schema, provenance=settings.provenance
            )
        except Exception:
            if settings.strict:
                raise
    sink_paths = [
        settings.resolve(p) for s in flow.get("sinks") or [] if s.get("format") == "JSON" for p in s.get("paths") or []
    ]
    check_no_overlap(sink_paths, source_paths)

    writes = _writes_per_name(flow)
    with ExitStack() as held:
        for name in {src["name"] for src in flow["sources"]} & scope.keys():
            if writes.get(name, 0) > 1:
                scope[name] = held.enter_context(stored(scope[name], "source"))
        apply_steps(scope, flow.get("transformations"), run_ts, settings.strict)
        return deliver_sinks(scope, flow.get("sinks") or [], settings, flow.get("name", ""))


def run_spec(
    spark: SparkSession,
    spec: str | dict,
    settings: RunSettings | None = None,
    bound: dict[str, DataFrame] | None = None,
) -> list[Delivery]:
    """Check a spec, then run its dataflows in order; return what was delivered.

    `bound` maps source names to DataFrames read by the caller (for
    sources the spec cannot read itself, such as a batch of topic messages).
    """
    settings = settings or RunSettings()
    problems = spec_problems(spec, bound_sources=set(bound or ()))
    if not settings.strict:
        problems = [p for p in problems if not isinstance(p, SkippableProblem)]
    if problems:
        raise SpecError(problems)
    doc = parse_spec(spec)
    sinks = [sink for flow in doc["dataflows"] for sink in flow.get("sinks") or []]
    if settings.topic_writer is None and any(sink["format"] == "KAFKA" for sink in sinks):
        raise NoTopicWriter("the spec has a topic sink but the run has no topic writer")
    run_ts = settings.run_ts or new_run_ts()
    out: list[Delivery] = []
    for pos, flow in enumerate(doc["dataflows"]):
        out.extend(replace(d, dataflow_pos=pos) for d in run_dataflow(spark, flow, settings, run_ts, bound))
    return out
