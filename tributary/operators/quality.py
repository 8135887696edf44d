"""Named data-quality rules: drop failing rows or only count them.

A rule is a boolean Column where true passes. A null result is *unknown*: a drop rule
removes such rows as well (they did not pass), and reports count them separately. Counting
uses ``DataFrame.observe`` so it rides along with the job that writes the data; no extra
scan is made. :func:`rule_report` gives the same counts as a table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    layer: str
    action: str  # "drop" or "warn"
    predicate: Callable[[], Column]

    def __post_init__(self) -> None:
        if self.action not in ("drop", "warn"):
            raise ValueError(f"rule {self.name}: action must be 'drop' or 'warn'")


def _metrics(rule: Rule) -> list[Column]:
    ok = rule.predicate()
    return [
        F.count(F.lit(1)).alias(f"{rule.name}__checked"),
        F.count_if(~ok).alias(f"{rule.name}__failed"),
        F.count_if(ok.isNull()).alias(f"{rule.name}__unknown"),
    ]


def apply_rules(df: DataFrame, rules: Sequence[Rule],
                observation: Observation | str | None = None) -> DataFrame:
    """Count failures of every rule on the incoming rows, then drop rows failing drop rules.

    ``observation`` names the metrics (or is an :class:`Observation` to read them from
    after an action). Counts cover all incoming rows, including the dropped ones.
    """
    if not rules:
        return df
    metrics = [m for rule in rules for m in _metrics(rule)]
    observed = df.observe(observation or "rules_" + "_".join(r.name for r in rules), *metrics)
    keep = F.lit(True)
    for rule in rules:
        if rule.action == "drop":
            keep = keep & F.coalesce(rule.predicate(), F.lit(False))
    return observed.filter(keep)


def rule_counts(rule: Rule, entering: Column | None = None) -> list[Column]:
    """Aggregate columns for one rule over rows where ``entering`` holds (all rows if None)."""
    ok = rule.predicate()
    inside = F.lit(True) if entering is None else F.coalesce(entering, F.lit(False))
    return [
        F.count_if(inside).alias(f"{rule.name}__checked"),
        F.count_if(inside & ~ok).alias(f"{rule.name}__failed"),
        F.count_if(inside & ok.isNull()).alias(f"{rule.name}__unknown"),
    ]


def rule_report(df: DataFrame, rules: Sequence[tuple[Rule, Column | None]]) -> DataFrame:
    """One row per rule with rows checked, failed and unknown, from a single aggregation.

    Each rule comes with the condition under which a row enters its layer, so rules of
    chained layers are all counted in one pass over the first layer's rows.
    """
    aggs = [c for rule, entering in rules for c in rule_counts(rule, entering)]
    totals = df.agg(*aggs)
    stack_args = ", ".join(
        f"'{r.name}', '{r.layer}', '{r.action}', `{r.name}__checked`, "
        f"`{r.name}__failed`, `{r.name}__unknown`"
        for r, _ in rules)
    return totals.selectExpr(
        f"stack({len(rules)}, {stack_args}) "
        "as (rule, layer, action, rows_checked, rows_failed, rows_unknown)")


def reported_counts(records: DataFrame, rules: Mapping[str, Sequence[Rule]]) -> DataFrame:
    """The counts of :func:`rule_report`, as running streams reported them while they applied their rules.

    ``records`` are listener records (event_type, recorded_at, body) and ``rules`` lists the rules of each
    observation. No data is read again. A batch that was repeated after a restart counts once; one
    whose query died before it reported the batch is missing.
    """
    parts = ("checked", "failed", "unknown")
    fields = {o: ", ".join(f"`{r.name}__{p}`: bigint" for r in rs for p in parts) for o, rs in rules.items()}
    observed = ", ".join(f"`{o}`: struct<{f}>" for o, f in fields.items())
    body = F.from_json("body", f"id string, batchId bigint, observedMetrics struct<{observed}>")
    counts = F.array(*[
        F.struct(F.lit(r.name).alias("rule"), F.lit(r.layer).alias("layer"), F.lit(r.action).alias("action"),
                 *[F.col("b.observedMetrics")[o][f"{r.name}__{p}"].alias(f"rows_{p}") for p in parts])
        for o, rs in rules.items() for r in rs])
    batches = (records.filter("event_type = 'progress'").withColumn("b", body)
               .select("b.id", "b.batchId", "recorded_at", F.inline(counts)).filter("rows_checked IS NOT NULL"))
    sums = [f"rows_{p}" for p in parts]
    last = batches.groupBy("id", "batchId", "rule", "layer", "action").agg(
        F.max(F.struct("recorded_at", *sums)).alias("_last"))
    return last.groupBy("rule", "layer", "action").agg(*[F.sum(f"_last.{c}").alias(c) for c in sums])
