"""Catalogue rule rows compiled to Column builders, with a registry for user checks.

A rule row names a rule (``IsNull``, ``IsTipo``, ``ValoresIn``, ``IsCNPJCliente`` or a
user-registered name), a column and an argument (``data_type``). ``compile_rule`` turns
a row into a :class:`Check`: a function from a row accessor to a finding-code Column.
Rows that cannot be applied (unknown rule or spec, missing argument) compile to None
and are skipped; ``catalog.check_rule_catalog`` reports them.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import re
from collections.abc import Callable

from pyspark.sql import Column

from feedcheck.functions import rules as R

# Row rules of the catalogue and the file-level rules that never run per row.
ROW_RULES = ("IsNull", "IsTipo", "ValoresIn", "IsCNPJCliente")
FILE_RULES = ("IsChaveMD5", "IsEncoding", "IsHeader", "ColunasObrigatoriasTabela")

_TEXT_SPEC = re.compile(r"Texto([0-9]+)")
_DATE_SPEC_PREFIX = "Data;"

# A builder gets the column name, the rule argument and an accessor returning the
# Column of any field of the row; it returns the code Column, or None to skip the rule.
RowAccessor = Callable[[str], Column]
RuleBuilder = Callable[[str, "str | None", RowAccessor], "Column | None"]


@dataclasses.dataclass(frozen=True)
class DateWindow:
    min_date: dt.date = R.DEFAULT_MIN_DATE
    as_of: dt.date = R.DEFAULT_AS_OF


def type_spec_ok(spec: str | None) -> bool:
    """True for the type specs ``IsTipo`` understands."""
    if spec is None:
        return False
    if spec in ("Inteiro", "Float"):
        return True
    m = _TEXT_SPEC.fullmatch(spec)
    if m:
        return int(m.group(1)) > 0
    return spec.startswith(_DATE_SPEC_PREFIX) and spec[len(_DATE_SPEC_PREFIX):] in R.DATE_FORMATS


def _type_rule(window: DateWindow) -> RuleBuilder:
    def build(column: str, spec: str | None, row: RowAccessor) -> Column | None:
        if not type_spec_ok(spec):
            return None
        value = row(column)
        if spec == "Inteiro":
            return R.integer_code(value)
        if spec == "Float":
            return R.decimal_code(value)
        m = _TEXT_SPEC.fullmatch(spec)
        if m:
            return R.max_length_code(value, int(m.group(1)))
        return R.date_code(value, spec[len(_DATE_SPEC_PREFIX):], window.min_date, window.as_of)

    return build


def _required_rule(column: str, arg: str | None, row: RowAccessor) -> Column | None:
    return R.required_code(row(column))


def _allowed_rule(column: str, arg: str | None, row: RowAccessor) -> Column | None:
    if not arg:
        return None
    return R.allowed_values_code(row(column), R.split_list(arg))


class RuleRegistry:
    """Rule names mapped to builders. Copy it and ``register`` user checks by name."""

    def __init__(self, window: DateWindow | None = None, known_columns: tuple[str, ...] = ()):
        self.window = window or DateWindow()
        self.known_columns = set(known_columns)
        self._builders: dict[str, RuleBuilder] = {
            "IsNull": _required_rule,
            "IsTipo": _type_rule(self.window),
            "ValoresIn": _allowed_rule,
            "IsCNPJCliente": self._tax_id_rule,
        }

    def _tax_id_rule(self, column: str, arg: str | None, row: RowAccessor) -> Column | None:
        if not arg or (self.known_columns and arg not in self.known_columns):
            return None
        return R.tax_id_code(row(column), row(arg))

    def register(self, name: str, builder: RuleBuilder) -> "RuleRegistry":
        self._builders[name] = builder
        return self

    def names(self) -> tuple[str, ...]:
        return tuple(self._builders)

    def build(self, rule_name: str, column: str, arg: str | None, row: RowAccessor) -> Column | None:
        builder = self._builders.get(rule_name)
        if builder is None:
            return None
        return builder(column, arg, row)

    def with_window(self, window: DateWindow) -> "RuleRegistry":
        out = RuleRegistry(window, tuple(self.known_columns))
        for name, b in self._builders.items():
            if name not in ("IsNull", "IsTipo", "ValoresIn", "IsCNPJCliente"):
                out.register(name, b)
        return out
