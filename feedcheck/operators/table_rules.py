"""Rules that look beyond one line: at totals within a file, or at another table.

Users register such rules by name. All of them are answered from one narrow copy of the lines,
which holds only the columns that they use: totals by aggregates whose partial sums are formed
before the shuffle, references by joins against distinct values. So a further rule never scans
the delivered rows again.
"""

from __future__ import annotations

import dataclasses
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedcheck.functions.rules import is_missing
from feedcheck.runtime import broadcast_if_small, materialize
from feedcheck.tables import FINDINGS_COLUMNS


@dataclasses.dataclass(frozen=True)
class TotalRule:
    """Within a file, ``amount`` summed over the lines of one ``column`` value is at most ``limit``."""

    column: str
    amount: Column
    limit: Column


@dataclasses.dataclass(frozen=True)
class ReferenceRule:
    """``column`` must be one of ``values``, a table whose only column holds the known ones."""

    column: str
    values: DataFrame


class TableRules:
    """Registered rules by the code that their findings carry."""

    def __init__(self) -> None:
        self.rules: dict[str, TotalRule | ReferenceRule] = {}

    def register(self, code: str, rule: TotalRule | ReferenceRule) -> TableRules:
        if code in self.rules:
            raise ValueError(f"{code} is registered already")
        self.rules[code] = rule
        return self

    def findings(self, lines: DataFrame) -> DataFrame:
        """Findings of all rules on distinct ``lines`` (path, line_no and billing columns).

        Missing values (null or '') are skipped and others compared as exact text. A reference
        rule reports every line with an unknown value, a total rule the first line of a value
        that exceeds the limit.
        """
        columns = sorted({r.column for r in self.rules.values()})
        totals: dict[str, list[tuple[str, int, TotalRule]]] = defaultdict(list)
        for at, (code, rule) in enumerate(self.rules.items()):
            if isinstance(rule, TotalRule):
                totals[rule.column].append((code, at, rule))
        amounts = [r.amount.alias(f"_{at}") for own in totals.values() for _, at, r in own]
        narrow = materialize(lines.select("path", "line_no", *columns, *amounts), "rule-lines")
        found = [
            narrow.filter(~is_missing(F.col(rule.column)))
            .join(_known(rule), narrow[rule.column] == F.col("_known"), "left_anti")
            .select("path", "line_no", F.lit(rule.column).alias("column_name"), F.col(rule.column).alias("value"), F.lit(code).alias("code"))
            for code, rule in self.rules.items() if isinstance(rule, ReferenceRule)
        ]
        for column, own in totals.items():
            sums = narrow.filter(~is_missing(F.col(column))).groupBy("path", column).agg(
                F.min("line_no").alias("line_no"), *[F.sum(f"_{at}").alias(f"_{at}") for _, at, _ in own]
            )
            exceeded = F.array(*[F.when(F.col(f"_{at}") > rule.limit, F.lit(code)) for code, at, rule in own])
            found.append(sums.select(
                "path", "line_no", F.lit(column).alias("column_name"), F.col(column).alias("value"), F.explode(F.array_compact(exceeded)).alias("code")
            ))
        out = lines.limit(0).select("path", "line_no", *[F.lit("").alias(c) for c in FINDINGS_COLUMNS[2:]])
        for part in found:
            out = out.unionByName(part)
        return out


def _known(rule: ReferenceRule) -> DataFrame:
    return broadcast_if_small(rule.values.toDF("_known").distinct())
