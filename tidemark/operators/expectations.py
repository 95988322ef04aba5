"""Row-level data-quality rules (expectations) with warn, drop and fail actions.

A rule is a named boolean predicate plus an action:

* ``warn``: keep the row, count the violation;
* ``drop``: remove the violating row;
* ``fail``: abort the update before anything is written.

A row passes a rule only when its predicate is TRUE; a null predicate counts as
broken. Every rule sees every row before any row is dropped, so a row that
breaks both a drop and a fail rule still fails the update.

All rules of a table are evaluated in one projection and counted in one
aggregate (one pass, one tiny result), never one job per rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

ACTIONS = ("warn", "drop", "fail")
RECORDS = "records"


class ExpectationFailed(RuntimeError):
    """A rule with action ``fail`` was broken; nothing downstream may be written."""

    def __init__(self, table: str, counts: dict[str, int]):
        self.table = table
        self.counts = counts
        detail = ", ".join(f"{k}: {v} rows" for k, v in counts.items())
        super().__init__(f"expectation failed on {table}: {detail}")


@dataclass(frozen=True)
class Expectation:
    name: str
    predicate: Column
    action: str = "warn"

    def __post_init__(self):
        if self.action not in ACTIONS:
            raise ValueError(f"unknown action {self.action!r}; use one of {ACTIONS}")

    def passed(self) -> Column:
        return F.coalesce(self.predicate, F.lit(False))


def _flag(rule: Expectation) -> str:
    return f"__ok_{rule.name}"


def with_rule_flags(df: DataFrame, rules: Sequence[Expectation]) -> DataFrame:
    """Add one boolean pass flag per rule (evaluated on the rows as given)."""
    return df.withColumns({_flag(r): r.passed() for r in rules})


def violation_counts(df: DataFrame, rules: Sequence[Expectation]) -> dict[str, int]:
    """Broken-row count per rule, computed in a single aggregate."""
    if not rules:
        return {}
    row = df.agg(*[F.count_if(~r.passed()).alias(r.name) for r in rules]).first()
    return {r.name: int(row[r.name] or 0) for r in rules}


def enforce(df: DataFrame, rules: Sequence[Expectation], table: str = "table") -> tuple[DataFrame, Observation]:
    """Apply the rules to ``df``.

    First checks every fail rule with an existence probe
    (``where(broken).limit(1)``): the filter is pushed below de-duplication
    and into the scan, so the probe reads only the predicate's columns and
    stops at the first broken row. A broken fail rule raises
    :class:`ExpectationFailed` before anything is returned, which is what keeps
    a failed update from writing anything (a ``raise_error`` inside the plan
    could be pruned, or miss rows a drop rule removed first).

    Returns the rows that pass every drop rule and an ``Observation`` that the
    same pass fills in: the number of rows (``RECORDS``) and of violations per
    rule, seen before any drop. :func:`observed_counts` reads it.
    """
    check_fail_rules(df, rules, table)
    obs = Observation()
    df = df.observe(obs, F.count(F.lit(1)).alias(RECORDS), *[F.count_if(~r.passed()).alias(r.name) for r in rules])
    return keep_passing(df, rules), obs


def observed_counts(obs: Observation, rules: Sequence[Expectation]) -> list[tuple[str, str, int, int]]:
    """(rule, action, passed, failed) of each rule, once the rows of :func:`enforce` have been written."""
    seen = obs.get
    return [(r.name, r.action, seen[RECORDS] - seen[r.name], seen[r.name]) for r in rules]


def check_fail_rules(df: DataFrame, rules: Sequence[Expectation], table: str = "table") -> None:
    """Raise :class:`ExpectationFailed` if any row breaks a fail rule (an existence probe per rule).

    Whether a row exists does not depend on de-duplication, so callers may
    probe the raw input, where the filter reaches the file scan.
    """
    for r in rules:
        if r.action == "fail" and df.where(~r.passed()).limit(1).count():
            raise ExpectationFailed(table, violation_counts(df, [r]))


def keep_passing(df: DataFrame, rules: Sequence[Expectation]) -> DataFrame:
    """Rows passing every drop rule (warn rules keep, fail rules are checked elsewhere)."""
    cond = F.lit(True)
    for r in rules:
        if r.action == "drop":
            cond = cond & r.passed()
    return df.where(cond)


def report(df: DataFrame, rules: Sequence[Expectation], table: str) -> DataFrame:
    """Passed and failed record counts per rule: one aggregate, then an unpivot.

    Columns: table_name, rule_name, action, passed_records, failed_records.
    """
    aggs = []
    for i, r in enumerate(rules):
        aggs.append(F.count_if(r.passed()).alias(f"p{i}"))
        aggs.append(F.count_if(~r.passed()).alias(f"f{i}"))
    counts = df.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(table).alias("table_name"),
                    F.lit(r.name).alias("rule_name"),
                    F.lit(r.action).alias("action"),
                    F.col(f"p{i}").alias("passed_records"),
                    F.col(f"f{i}").alias("failed_records"),
                )
                for i, r in enumerate(rules)
            ]
        )
    )
    return counts.select(rows.alias("r")).select("r.*")


def quarantine(df: DataFrame, rules: Sequence[Expectation], keep: Sequence[str]) -> DataFrame:
    """Rows breaking at least one rule, with the broken rule names and the action taken.

    ``failed_rules`` lists names in rule order; ``action`` is ``fail`` if any
    fail rule is broken, else ``drop`` if any drop rule is, else ``warn``.
    This never raises: it is the place a failed update is inspected.
    """
    broken = [F.when(~r.passed(), F.lit(r.name)) for r in rules]
    failed_rules = F.filter(F.array(*broken), lambda x: x.isNotNull())

    def any_broken(action: str) -> Column:
        cond = F.lit(False)
        for r in rules:
            if r.action == action:
                cond = cond | ~r.passed()
        return cond

    action = (
        F.when(any_broken("fail"), "fail").when(any_broken("drop"), "drop").otherwise("warn")
    )
    return (
        df.select(*keep, failed_rules.alias("failed_rules"), action.alias("action"))
        .where(F.size("failed_rules") > 0)
    )


def gate(report_df: DataFrame, max_rate: float = 0.01) -> DataFrame:
    """Pass or fail each rule of a :func:`report` against a maximum violation rate.

    A fail rule passes only with zero violations, whatever the rate.
    """
    total = F.col("passed_records") + F.col("failed_records")
    rate = F.when(total == 0, F.lit(0.0)).otherwise(F.col("failed_records") / total)
    passed = F.when(F.col("action") == "fail", F.col("failed_records") == 0).otherwise(
        rate <= F.lit(max_rate)
    )
    return report_df.select(
        "table_name",
        "rule_name",
        rate.cast("double").alias("failed_rate"),
        F.lit(float(max_rate)).alias("max_rate"),
        passed.alias("passed"),
    )


class GateClosed(RuntimeError):
    """At least one rule failed the quality gate; downstream tables must not be published."""


def require_gate(gate_df: DataFrame) -> None:
    """Raise :class:`GateClosed` when any rule failed the gate (the result is one row per rule)."""
    failing = [f"{r.table_name}.{r.rule_name}" for r in gate_df.where(~F.col("passed")).collect()]
    if failing:
        raise GateClosed("quality gate failed for " + ", ".join(failing))
