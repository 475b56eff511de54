"""Column -> Column helpers for dirty accounting text.

All helpers are pure built-in expressions, so they stay inside whole-stage
codegen and push no data through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.rules import BLANK_TOKENS, NULL_TOKENS

MONEY = "decimal(18,2)"
TOTAL = "decimal(28,2)"

# Plain decimal number text: optional sign, digits with at most one point,
# optional exponent.
_NUMBER_RE = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# Account codes written as numbers with a spurious ".0" tail ("1000.0").
_DOT_ZERO_RE = r"^-*\d[\d-]*\.0$"
# Optional time of day after a date ("2024-01-05 10:30", "...T10:30:00").
_TIME_TAIL_RE = r"[ T]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?\s*([AaPp][Mm])?$"
# Characters stripped from amount text, and "(x)" for negative amounts.
_STRIP_RE = r"[,$€£\s]"
_PAREN_RE = r"^\((.*)\)$"
# Accepted date formats, tried in order (month first when ambiguous).
DATE_FORMATS = ["yyyy-M-d", "M/d/yyyy", "d/M/yyyy", "d-MMM-yyyy"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _name(c) -> str | None:
    """SQL text of a plain column name, else None.  Helpers given a name
    build one SQL expression (a single call into the JVM) instead of a tree
    of Column calls; the result is the same expression."""
    if isinstance(c, str) and "`" not in c:
        return f"`{c}`"
    return None


def _lit(text: str) -> str:
    """SQL string literal of ``text`` (backslashes and quotes escaped)."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_list(values) -> str:
    return ", ".join(_lit(v) for v in values)


def is_null_token(c) -> Column:
    """True when text is null, blank or a null token ('nan', 'none', '<na>')."""
    c = _col(c)
    return c.isNull() | F.lower(F.trim(c)).isin(NULL_TOKENS)


def is_blank(c) -> Column:
    """True when text is null, blank or any null token incl. 'nat' and 'null'."""
    n = _name(c)
    if n:
        return F.expr(f"({n} IS NULL OR lower(trim({n})) IN ({_sql_list(BLANK_TOKENS)}))")
    c = _col(c)
    return c.isNull() | F.lower(F.trim(c)).isin(BLANK_TOKENS)


def normalise_code(c) -> Column:
    """Normalised account code: trimmed, null tokens -> '', '1000.0' -> '1000'.

    A null input stays null so callers can tell "no value" from "blank".
    """
    n = _name(c)
    if n:
        return F.expr(
            f"CASE WHEN {n} IS NULL THEN CAST(NULL AS STRING) "
            f"WHEN lower(trim({n})) IN ({_sql_list(NULL_TOKENS)}) THEN '' "
            f"WHEN contains({n}, '.0') AND trim({n}) RLIKE {_lit(_DOT_ZERO_RE)} THEN substring(trim({n}), 1, length(trim({n})) - 2) "
            f"ELSE trim({n}) END")
    c = _col(c)
    t = F.trim(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(F.lower(t).isin(NULL_TOKENS), F.lit(""))
        .when(t.rlike(_DOT_ZERO_RE), F.regexp_replace(t, r"\.0$", ""))
        .otherwise(t)
    )


def code_key(c) -> Column:
    """Normalised code with null folded to '' (the 'blank code' group)."""
    n = _name(c)
    if n:
        return F.expr(
            f"CASE WHEN {n} IS NULL OR lower(trim({n})) IN ({_sql_list(NULL_TOKENS)}) THEN '' "
            f"WHEN contains({n}, '.0') AND trim({n}) RLIKE {_lit(_DOT_ZERO_RE)} THEN substring(trim({n}), 1, length(trim({n})) - 2) "
            f"ELSE trim({n}) END")
    return F.coalesce(normalise_code(c), F.lit(""))


def code_number(c) -> Column:
    """Numeric value of a normalised code, null when it is not a number."""
    c = _col(c)
    return F.when(c.rlike(_NUMBER_RE), c.try_cast("double"))


def is_numeric(c) -> Column:
    return code_number(c).isNotNull()


def is_income_code(c) -> Column:
    """Income-statement accounts are the numeric codes 4000-6999."""
    name = _name(c)
    if name:
        return F.expr(f"coalesce(CASE WHEN {name} RLIKE {_lit(_NUMBER_RE)} THEN "
                      f"try_cast({name} AS DOUBLE) BETWEEN 4000 AND 6999 END, false)")
    n = code_number(c)
    return F.coalesce((n >= 4000) & (n <= 6999), F.lit(False))


def amount_text(c) -> Column:
    """Amount text stripped of ',', currency symbols and spaces; '(x)' -> '-x'."""
    c = _col(c)
    s = F.regexp_replace(c, _STRIP_RE, "")
    return F.regexp_replace(s, _PAREN_RE, "-$1")


def parse_amount(c) -> Column:
    """Exact amount from delivered text, half-even to cents; null when bad.

    Blank text and null tokens read as 0.
    """
    n = _name(c)
    if n:
        txt = f"regexp_replace(regexp_replace({n}, {_lit(_STRIP_RE)}, ''), {_lit(_PAREN_RE)}, '-$1')"
        return F.expr(
            f"CASE WHEN {n} IS NULL OR lower(trim({n})) IN ({_sql_list(BLANK_TOKENS)}) THEN CAST(0 AS {MONEY}) "
            f"WHEN {txt} RLIKE {_lit(_NUMBER_RE)} THEN try_cast(bround(try_cast({txt} AS DECIMAL(38,10)), 2) AS {MONEY}) END")
    c = _col(c)
    s = amount_text(c)
    value = F.bround(s.try_cast("decimal(38,10)"), 2).try_cast(MONEY)
    return F.when(is_blank(c), F.lit(0).cast(MONEY)).when(s.rlike(_NUMBER_RE), value)


def amount_is_bad(c) -> Column:
    """True when non-blank amount text is not a number."""
    return ~is_blank(c) & parse_amount(c).isNull()


def parse_date(c) -> Column:
    """Date from text in one of DATE_FORMATS (optionally with a time)."""
    c = _col(c)
    t = F.regexp_replace(F.trim(c), _TIME_TAIL_RE, "")
    parsed = [F.try_to_timestamp(t, F.lit(fmt)) for fmt in DATE_FORMATS]
    return F.when(is_blank(c), F.lit(None).cast("date")).otherwise(F.coalesce(*parsed).cast("date"))


def nz(c) -> Column:
    """Money with null as 0."""
    n = _name(c)
    if n:
        return F.expr(f"coalesce({n}, CAST(0 AS {MONEY}))")
    return F.coalesce(_col(c), F.lit(0).cast(MONEY))


def total(c) -> Column:
    """Sum of money, exact, 0 when empty."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL)


def safe_ratio(num, den) -> Column:
    """num / den as double, 0 when den is 0 or null."""
    num, den = _col(num).cast("double"), _col(den).cast("double")
    return F.when(F.coalesce(den, F.lit(0.0)) == 0, F.lit(0.0)).otherwise(num / den)


def is_formula_text(c) -> Column:
    """Text a spreadsheet would run as a formula: leading = + - @ tab CR and
    not a number once ',' and spaces are removed."""
    c = _col(c)
    bare = F.regexp_replace(c, r"[, ]", "")
    starts = F.substring(c, 1, 1).isin("=", "+", "-", "@", "\t", "\r")
    return F.coalesce(starts & ~bare.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$"), F.lit(False))


def sanitize_text(c) -> Column:
    """Prefix formula-like text with an apostrophe; other text is unchanged."""
    c = _col(c)
    return F.when(is_formula_text(c), F.concat(F.lit("'"), c)).otherwise(c)
