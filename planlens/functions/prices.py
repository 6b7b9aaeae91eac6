"""Prices read out of benefit sentences.

Benefit sentences are HTML-like text in which the amounts stand in bold spans:
``<b>$29.50</b> per month``, ``<b>%20</b> of the cost``.  Three readers turn a
sentence into a number:

* ``copay``: the first bold dollar amount;
* ``coinsurance``: the first bold leading-percent number, not divided by 100;
* ``premium``: the monthly premium, which divides yearly amounts by 12 and adds
  the Part B premium when the sentence says the plan premium comes on top of it.

Rules of ``amount(text, marker)`` (copay uses marker ``<b>$``, coinsurance
``<b>%``):

1. NULL or empty text, or text without the marker in any letter case, is 0.
2. The marker must then occur in its exact case, else the value is NULL.
3. The token lies between the first exact marker and the next ``</b>``; with no
   ``</b>`` after it the value is NULL.
4. A token holding a space or a hyphen (a range such as ``10-40``) is 0.
5. A token such as ``12``, ``12.``, ``12.5`` or ``.5`` is its value; anything
   else (``1,200``, an empty token, ``1e2``) is NULL, so a sentence that cannot
   be read never passes for a free benefit.

The premium rules keep some long-standing quirks on purpose: the text after the
*first* ``</b>`` decides everything (even when that span comes before the
amount); "Part B" there adds the surcharge and cuts that tail to what follows
the exact-case "Part B"; a second ``<b>$`` left in the tail counts the first
amount twice; and "year" left in the tail divides the amount, not the
surcharge, by 12.

Each reader is written once, as a Spark SQL expression over one string.  The
same text becomes a ``Column`` (``premium_col`` ...) for the DataFrame API and
the body of a session SQL function (``premcalc`` ...) for SQL users, so the
two can never drift apart.  Everything stays inside Catalyst and whole-stage
code generation: no Python runs per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import PART_B_PREMIUM

# A readable amount: digits with an optional decimal point, or a point and
# digits.  ``\z`` is the very end of the text (``$`` would also accept a final
# line break, which the cast to a number would then silently trim).
NUMBER_PATTERN = r"^([0-9]+[.]?[0-9]*|[.][0-9]+)\z"

DOLLAR = "<b>$"
PERCENT = "<b>%"
CLOSE = "</b>"

# The token of a marker: from the first exact marker to the next ``</b>``.
# The leftmost match starts at the first marker whenever any marker has a
# closing tag after it, and the lazy group stops at the next ``</b>``.
TOKEN_PATTERNS = {DOLLAR: r"(?s)<b>[$](.*?)</b>", PERCENT: r"(?s)<b>%(.*?)</b>"}


def _lit(s: str) -> str:
    """A Spark SQL string literal."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


# A reader is a list of named steps; each step is SQL text over the input
# ``{t}`` and the names of earlier steps.  The last step is the value.  Steps
# refer to each other as few times as possible, because the SQL functions
# fold them into one expression.

def _amount_steps(marker: str, p: str) -> list[tuple[str, str]]:
    """Steps of ``amount(t, marker)``; step names start with ``p``."""
    pattern = _lit(TOKEN_PATTERNS[marker])
    tok = f"{p}_tok"
    return [
        (tok, f"CASE WHEN {{t}} RLIKE {pattern} THEN regexp_extract({{t}}, {pattern}, 1) END"),
        (f"{p}_amount",
         f"CASE WHEN {{t}} IS NULL OR {{t}} = '' OR instr(lower({{t}}), {_lit(marker.lower())}) = 0 "
         f"THEN CAST(0 AS DOUBLE) "
         f"WHEN {tok} IS NULL THEN CAST(NULL AS DOUBLE) "
         f"WHEN {tok} RLIKE '[ -]' THEN CAST(0 AS DOUBLE) "
         f"WHEN {tok} RLIKE {_lit(NUMBER_PATTERN)} THEN try_cast({tok} AS DOUBLE) "
         f"ELSE CAST(NULL AS DOUBLE) END"),
    ]


def premium_steps(part_b: float = PART_B_PREMIUM) -> list[tuple[str, str]]:
    """Steps of the monthly premium."""
    return _amount_steps(DOLLAR, "__pd") + [
        # The text after the first </b>, '' if there is none.
        ("__pf_tail", f"regexp_extract({{t}}, {_lit('(?s)</b>(.*)')}, 1)"),
        ("__pf_part_b", "instr(lower(__pf_tail), 'part b') > 0"),
        # With Part B mentioned, only what follows the first exact 'Part B'.
        ("__pf_rest", f"CASE WHEN __pf_part_b "
                      f"THEN regexp_extract(__pf_tail, {_lit('(?s)Part B(.*)')}, 1) "
                      f"ELSE __pf_tail END"),
        # A second dollar marker left in the rest counts the first amount
        # twice; a ranged token is then parsed as an empty number, which
        # cannot be read.  'year' left in the rest makes it a yearly amount.
        ("__pf_value", f"CASE WHEN {{t}} IS NULL OR {{t}} = '' "
                       f"OR instr(lower({{t}}), {_lit(DOLLAR)}) = 0 THEN CAST(0 AS DOUBLE) "
                       f"ELSE __pd_amount "
                       f"* (CASE WHEN instr(lower(__pf_rest), {_lit(DOLLAR)}) > 0 "
                       f"THEN (CASE WHEN __pd_tok RLIKE '[ -]' THEN CAST(NULL AS DOUBLE) "
                       f"ELSE CAST(2 AS DOUBLE) END) ELSE CAST(1 AS DOUBLE) END) "
                       f"/ (CASE WHEN instr(lower(__pf_rest), 'year') > 0 "
                       f"THEN CAST(12 AS DOUBLE) ELSE CAST(1 AS DOUBLE) END) "
                       f"+ (CASE WHEN __pf_part_b THEN CAST({float(part_b)!r} AS DOUBLE) "
                       f"ELSE CAST(0 AS DOUBLE) END) END"),
    ]


def copay_steps() -> list[tuple[str, str]]:
    return _amount_steps(DOLLAR, "__cd")


def coinsurance_steps() -> list[tuple[str, str]]:
    return _amount_steps(PERCENT, "__cp")


TRAILING_PERCENT_PATTERN = "<b>([0-9]+[.]?[0-9]*|[.][0-9]+)%</b>"


def coinsurance_either_form_steps() -> list[tuple[str, str]]:
    """Coinsurance that also accepts ``<b>20%</b>`` when no ``<b>%`` occurs."""
    pattern = _lit(TRAILING_PERCENT_PATTERN)
    return coinsurance_steps() + [
        ("__ce_value", f"CASE WHEN {{t}} IS NOT NULL AND instr(lower({{t}}), {_lit(PERCENT)}) > 0 "
                       f"THEN __cp_amount "
                       f"WHEN {{t}} RLIKE {pattern} "
                       f"THEN try_cast(regexp_extract({{t}}, {pattern}, 1) AS DOUBLE) "
                       f"ELSE CAST(0 AS DOUBLE) END"),
    ]


def inline(steps: list[tuple[str, str]], t: str) -> str:
    """The steps folded into one SQL expression over the input expression ``t``."""
    done: dict[str, str] = {}
    for name, body in steps:
        text = body.replace("{t}", t)
        for earlier in sorted(done, key=len, reverse=True):
            text = re.sub(rf"\b{re.escape(earlier)}\b", lambda _, e=earlier: f"({done[e]})", text)
        done[name] = text
    return done[steps[-1][0]]


def amount_sql(t: str, marker: str) -> str:
    """SQL text of ``amount(t, marker)``; ``t`` is an SQL expression."""
    return inline(_amount_steps(marker, "__am"), t)


def premium_sql(t: str, part_b: float = PART_B_PREMIUM) -> str:
    """SQL text of the monthly premium of sentence ``t``."""
    return inline(premium_steps(part_b), t)


def copay_sql(t: str) -> str:
    """SQL text of the copay of sentence ``t``: the first bold dollar amount."""
    return inline(copay_steps(), t)


def coinsurance_sql(t: str) -> str:
    """SQL text of the coinsurance of ``t``: the first bold leading-percent number."""
    return inline(coinsurance_steps(), t)


def coinsurance_either_form_sql(t: str) -> str:
    return inline(coinsurance_either_form_steps(), t)


def _ref(column: str | Column) -> str:
    if isinstance(column, Column):
        raise TypeError("pass the column name; the reader is written as SQL text")
    return "`" + column.replace("`", "``") + "`"


def premium_col(column: str = "benefit", part_b: float = PART_B_PREMIUM) -> Column:
    """The premium as one Column expression, for use inside other expressions."""
    return F.expr(premium_sql(_ref(column), part_b))


def copay_col(column: str = "benefit") -> Column:
    """The copay as one Column expression."""
    return F.expr(copay_sql(_ref(column)))


def coinsurance_col(column: str = "benefit", trailing_percent: bool = False) -> Column:
    """The coinsurance as one Column expression."""
    if trailing_percent:
        return F.expr(coinsurance_either_form_sql(_ref(column)))
    return F.expr(coinsurance_sql(_ref(column)))


def _with_steps(df: DataFrame, steps: list[tuple[str, str]], column: str, name: str) -> DataFrame:
    """Adds the value of ``steps`` over ``column`` as ``name``.

    Every step becomes its own projection, so each substring or test is
    computed once per row; Catalyst keeps the projections apart rather than
    copying a costly expression into every place that uses it.
    """
    ref = _ref(column)
    out = df
    for step, body in steps:
        out = out.withColumn(step, F.expr(body.replace("{t}", ref)))
    out = out.withColumn(name, F.col(steps[-1][0]))
    return out.drop(*[step for step, _ in steps])


def with_premium(services: DataFrame, part_b: float = PART_B_PREMIUM,
                 column: str = "benefit", name: str = "prem") -> DataFrame:
    """Adds ``prem``, the monthly premium read from the benefit sentence."""
    return _with_steps(services, premium_steps(part_b), column, name)


def with_copay(services: DataFrame, column: str = "benefit", name: str = "copay") -> DataFrame:
    """Adds ``copay``, the first bold dollar amount of the benefit sentence."""
    return _with_steps(services, copay_steps(), column, name)


def with_coinsurance(services: DataFrame, trailing_percent: bool = False,
                     column: str = "benefit", name: str = "coinsurance") -> DataFrame:
    """Adds ``coinsurance``, the first bold percentage, not divided by 100.

    With ``trailing_percent`` a sentence without any ``<b>%`` may also give its
    first ``<b>20%</b>``-style span.
    """
    steps = coinsurance_either_form_steps() if trailing_percent else coinsurance_steps()
    return _with_steps(services, steps, column, name)


# Session SQL functions: name -> body over the parameter ``b``.
SQL_FUNCTIONS = {
    "premcalc": premium_sql("b"),
    "copaycalc": copay_sql("b"),
    "coinscalc": coinsurance_sql("b"),
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Lets SQL call ``premcalc``, ``copaycalc`` and ``coinscalc`` on a string.

    They are SQL-bodied temporary functions, so Catalyst inlines them: they
    work in SELECT, WHERE and inside aggregates with no Python involved.
    """
    for name, body in SQL_FUNCTIONS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(b STRING) RETURNS DOUBLE RETURN {body}"
        )
    return list(SQL_FUNCTIONS)
