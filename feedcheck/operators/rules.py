"""Single-rule checks over billing rows, with the default parameters of a billing feed.

Each check returns findings (path, line_no, column_name, value, code): one row per
distinct violating (path, line_no, column_name). Rules are evaluated map-side in one
projection; only the (much smaller) findings are shuffled, to drop the copies that a
re-appended file leaves behind. ``value`` is the original text (NULL for REQUIRED).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedcheck.functions import rules as R
from feedcheck.tables import FINDINGS_COLUMNS

# A check: the column it reports, the value it reports, and its code Column.
Check = tuple[str, Column, Column]

DEFAULT_REQUIRED = ("invoice_id", "item_no", "customer_code", "issue_date")
DEFAULT_INTEGER = ("invoice_id", "item_no", "quantity")
DEFAULT_DECIMAL = ("amount",)
DEFAULT_DATES = {"issue_date": R.DAY_FIRST, "due_date": R.DAY_FIRST, "updated_at": R.DATE_TIME}
DEFAULT_LIMITS = {"segment": 12, "description": 200}
# The 27 two-letter codes of the Brazilian states and federal district, as listed in layouts.
BRAZILIAN_STATES = (
    "AC, AL, AP, AM, BA, CE, DF, ES, GO, MA, MT, MS, MG, PA, PB, PR, PE, PI, RJ, RN, RS, RO, RR, SC, SP, SE, TO"
)
DEFAULT_LISTS = {"party_type": "PF, PJ", "status": "N, C, P", "state": BRAZILIAN_STATES}
DEFAULT_TAX_ID = ("tax_id", "party_type")

FINDING_KEY = ("path", "line_no", "column_name", "code")


def apply_checks(rows: DataFrame, checks: Iterable[Check], distinct: bool = True) -> DataFrame:
    """Evaluate all checks in one projection and return their findings.

    The codes (and the reported values) are computed by one plain projection, which
    whole-stage code generation compiles; only then are the codes packed into an array and
    exploded, and non-violations dropped. The column's name and value are looked up for
    violations alone. There is one scan and no shuffle before the de-duplication of findings.
    """
    checks = list(checks)
    if not checks:
        empty = rows.select("path", "line_no").limit(0)
        return empty.select(
            "path",
            "line_no",
            F.lit(None).cast("string").alias("column_name"),
            F.lit(None).cast("string").alias("value"),
            F.lit(None).cast("string").alias("code"),
        )
    values: dict[str, Column] = {}
    for _, value, _ in checks:
        values.setdefault(str(value), value.cast("string").alias(f"_v{len(values)}"))
    codes = [code.alias(f"_k{i}") for i, (_, _, code) in enumerate(checks)]
    names = F.array(*[F.lit(name) for name, _, _ in checks])
    places = F.array(*[F.lit(list(values).index(str(value))) for _, value, _ in checks])
    coded = rows.select("path", "line_no", *values.values(), *codes)
    found = coded.select(
        "path", "line_no", *[f"_v{i}" for i in range(len(values))], F.posexplode(F.array(*[f"_k{i}" for i in range(len(codes))])).alias("_at", "code")
    )
    out = found.filter(F.col("code").isNotNull()).select(
        "path",
        "line_no",
        F.get(names, F.col("_at")).alias("column_name"),
        F.get(F.array(*[f"_v{i}" for i in range(len(values))]), F.get(places, F.col("_at"))).alias("value"),
        "code",
    )
    # A finding's value is fixed by its key (copies of a line are identical), so a plain
    # DISTINCT (hash aggregation on the key columns) removes the copies.
    return out.distinct() if distinct else out


def required_checks(columns: Iterable[str] = DEFAULT_REQUIRED) -> list[Check]:
    return [(c, F.lit(None).cast("string"), R.required_code(F.col(c))) for c in columns]


def integer_checks(columns: Iterable[str] = DEFAULT_INTEGER) -> list[Check]:
    return [(c, F.col(c), R.integer_code(F.col(c))) for c in columns]


def decimal_checks(columns: Iterable[str] = DEFAULT_DECIMAL) -> list[Check]:
    return [(c, F.col(c), R.decimal_code(F.col(c))) for c in columns]


def date_checks(
    formats: dict[str, str] | None = None,
    min_date: dt.date = R.DEFAULT_MIN_DATE,
    as_of: dt.date = R.DEFAULT_AS_OF,
) -> list[Check]:
    formats = DEFAULT_DATES if formats is None else formats
    return [(c, F.col(c), R.date_code(F.col(c), f, min_date, as_of)) for c, f in formats.items()]


def max_length_checks(limits: dict[str, int] | None = None) -> list[Check]:
    limits = DEFAULT_LIMITS if limits is None else limits
    return [(c, F.col(c), R.max_length_code(F.col(c), n)) for c, n in limits.items()]


def allowed_values_checks(lists: dict[str, str] | None = None) -> list[Check]:
    lists = DEFAULT_LISTS if lists is None else lists
    return [(c, F.col(c), R.allowed_values_code(F.col(c), R.split_list(v))) for c, v in lists.items()]


def tax_id_checks(column: str = DEFAULT_TAX_ID[0], type_column: str = DEFAULT_TAX_ID[1]) -> list[Check]:
    return [(column, F.col(column), R.tax_id_code(F.col(column), F.col(type_column)))]


def all_default_checks(as_of: dt.date = R.DEFAULT_AS_OF) -> list[Check]:
    """Every single-rule check with its default parameters."""
    return (
        required_checks()
        + integer_checks()
        + decimal_checks()
        + date_checks(as_of=as_of)
        + max_length_checks()
        + allowed_values_checks()
        + tax_id_checks()
    )


def rule_required(billing: DataFrame, columns: Iterable[str] = DEFAULT_REQUIRED) -> DataFrame:
    return apply_checks(billing, required_checks(columns))


def rule_integer(billing: DataFrame, columns: Iterable[str] = DEFAULT_INTEGER) -> DataFrame:
    return apply_checks(billing, integer_checks(columns))


def rule_decimal(billing: DataFrame, columns: Iterable[str] = DEFAULT_DECIMAL) -> DataFrame:
    return apply_checks(billing, decimal_checks(columns))


def rule_date(
    billing: DataFrame,
    formats: dict[str, str] | None = None,
    min_date: dt.date = R.DEFAULT_MIN_DATE,
    as_of: dt.date = R.DEFAULT_AS_OF,
) -> DataFrame:
    return apply_checks(billing, date_checks(formats, min_date, as_of))


def rule_max_length(billing: DataFrame, limits: dict[str, int] | None = None) -> DataFrame:
    return apply_checks(billing, max_length_checks(limits))


def rule_allowed_values(billing: DataFrame, lists: dict[str, str] | None = None) -> DataFrame:
    return apply_checks(billing, allowed_values_checks(lists))


def rule_tax_id(billing: DataFrame, column: str = "tax_id", type_column: str = "party_type") -> DataFrame:
    return apply_checks(billing, tax_id_checks(column, type_column))


def union_findings(billing: DataFrame, as_of: dt.date = R.DEFAULT_AS_OF) -> DataFrame:
    """All single-rule findings stacked. No two checks share a (column, code), so one fused
    pass de-duplicated on the finding key equals the union of the separate checks."""
    return apply_checks(billing, all_default_checks(as_of))


# Reference SQL (DuckDB) for each single-rule check, over the table billing_records.
# They restate the rules with independent expressions and serve as test oracles.

RULE_REQUIRED_SQL = r"""
WITH u AS (
  SELECT path, line_no, 'invoice_id' AS column_name, invoice_id AS v FROM billing_records
  UNION ALL SELECT path, line_no, 'item_no', item_no FROM billing_records
  UNION ALL SELECT path, line_no, 'customer_code', customer_code FROM billing_records
  UNION ALL SELECT path, line_no, 'issue_date', issue_date FROM billing_records
)
SELECT DISTINCT path, line_no, column_name, CAST(NULL AS VARCHAR) AS value, 'REQUIRED' AS code
FROM u WHERE v IS NULL OR v = ''
"""

RULE_INTEGER_SQL = r"""
WITH u AS (
  SELECT path, line_no, 'invoice_id' AS column_name, invoice_id AS v FROM billing_records
  UNION ALL SELECT path, line_no, 'item_no', item_no FROM billing_records
  UNION ALL SELECT path, line_no, 'quantity', quantity FROM billing_records
), t AS (
  SELECT *, replace(replace(v, '.', ''), ',', '.') AS s FROM u WHERE v IS NOT NULL AND v <> ''
), p AS (
  SELECT *,
    regexp_full_match(s, '[\x00-\x20]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]*)[\x00-\x20]*') AS shape_ok,
    regexp_extract(s, '^[\x00-\x20]*([+-]?)', 1) AS sgn,
    ltrim(regexp_extract(s, '^[\x00-\x20]*[+-]?([0-9]*)', 1), '0') AS digits
  FROM t
)
SELECT DISTINCT path, line_no, column_name, v AS value, 'NOT_INTEGER' AS code
FROM p
WHERE NOT (shape_ok AND length(digits) <= 10
           AND TRY_CAST(sgn || '0' || digits AS BIGINT) BETWEEN -2147483648 AND 2147483647)
"""

RULE_DECIMAL_SQL = r"""
WITH t AS (
  SELECT path, line_no, 'amount' AS column_name, amount AS v,
         replace(replace(amount, '.', ''), ',', '.') AS s
  FROM billing_records WHERE amount IS NOT NULL AND amount <> ''
), p AS (
  SELECT *,
    regexp_full_match(s, '[\x00-\x20]*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]{1,3})?[\x00-\x20]*') AS shape_ok,
    TRY_CAST(regexp_extract(s, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]{1,3})?', 0) AS DECIMAL(38,2)) AS d
  FROM t
)
SELECT DISTINCT path, line_no, column_name, v AS value, 'NOT_DECIMAL' AS code
FROM p
WHERE NOT coalesce(shape_ok AND abs(d) < 10000000000000000, false)
"""

RULE_DATE_SQL = r"""
WITH u AS (
  SELECT path, line_no, 'issue_date' AS column_name, issue_date AS v, 'dmy' AS fmt FROM billing_records
  UNION ALL SELECT path, line_no, 'due_date', due_date, 'dmy' FROM billing_records
  UNION ALL SELECT path, line_no, 'updated_at', updated_at, 'ts' FROM billing_records
), t AS (
  SELECT *,
    CASE WHEN fmt = 'dmy' AND regexp_full_match(v, '[0-9]{2}/[0-9]{2}/[0-9]{1,4}')
           THEN try(make_date(CAST(split_part(v, '/', 3) AS INT), CAST(split_part(v, '/', 2) AS INT),
                              CAST(split_part(v, '/', 1) AS INT)))
         WHEN fmt = 'ts' AND regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
           THEN try(make_date(CAST(substr(v, 1, 4) AS INT), CAST(substr(v, 6, 2) AS INT), CAST(substr(v, 9, 2) AS INT)))
    END AS d
  FROM u WHERE v IS NOT NULL AND v <> ''
)
SELECT DISTINCT path, line_no, column_name, v AS value,
  CASE WHEN d IS NULL THEN 'BAD_DATE'
       WHEN d <= DATE '2022-01-01' THEN 'DATE_TOO_OLD'
       ELSE 'DATE_IN_FUTURE' END AS code
FROM t
WHERE d IS NULL OR d <= DATE '2022-01-01' OR d >= DATE '2025-02-01'
"""

RULE_MAX_LENGTH_SQL = r"""
SELECT DISTINCT path, line_no, 'segment' AS column_name, segment AS value, 'TOO_LONG' AS code
FROM billing_records WHERE segment <> '' AND length(segment) > 12
UNION
SELECT DISTINCT path, line_no, 'description', description, 'TOO_LONG'
FROM billing_records WHERE description <> '' AND length(description) > 200
"""

RULE_ALLOWED_VALUES_SQL = r"""
WITH u AS (
  SELECT path, line_no, 'party_type' AS column_name, party_type AS v,
         string_split('PF, PJ', ', ') AS allowed FROM billing_records
  UNION ALL SELECT path, line_no, 'status', status, string_split('N, C, P', ', ') FROM billing_records
  UNION ALL SELECT path, line_no, 'state', state,
         string_split('AC, AL, AP, AM, BA, CE, DF, ES, GO, MA, MT, MS, MG, PA, PB, PR, PE, PI, RJ, RN, RS, RO, RR, SC, SP, SE, TO', ', ')
         FROM billing_records
)
SELECT DISTINCT path, line_no, column_name, v AS value, 'NOT_ALLOWED' AS code
FROM u WHERE v IS NOT NULL AND v <> '' AND NOT list_contains(allowed, v)
"""

RULE_TAX_ID_SQL = r"""
SELECT DISTINCT path, line_no, 'tax_id' AS column_name, tax_id AS value, 'BAD_TAX_ID' AS code
FROM billing_records
WHERE tax_id IS NOT NULL AND tax_id <> ''
  AND NOT coalesce(
    (length(regexp_replace(tax_id, '[./-]', '', 'g')) = 14 AND party_type = 'PJ')
    OR (length(regexp_replace(tax_id, '[./-]', '', 'g')) = 11 AND party_type = 'PF'), false)
"""

UNION_FINDINGS_SQL = " UNION ALL ".join(
    f"SELECT * FROM ({q})"
    for q in (
        RULE_REQUIRED_SQL,
        RULE_INTEGER_SQL,
        RULE_DECIMAL_SQL,
        RULE_DATE_SQL,
        RULE_MAX_LENGTH_SQL,
        RULE_ALLOWED_VALUES_SQL,
        RULE_TAX_ID_SQL,
    )
)
