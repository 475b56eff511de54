"""Account classification by an ordered rule list, first match winning.

The rules are compiled into one ``CASE WHEN`` chain evaluated in generated
code over the rows of the chart.  Custom rule lists use the same compiler.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import code_key, is_numeric
from ledgerlake.functions.rules import CLASSIFICATION_RULES, MANUAL_PLACEMENT

OUTPUT_FIELDS = [
    "financial_statement", "bs_category", "bs_sub_category", "pl_category",
    "pl_sub_category", "grouping_label", "sort_order", "is_contra", "rule_no",
]


def _sql_text(v) -> str:
    if v is None:
        return "CAST(NULL AS STRING)"
    return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _rule_sql(rule, number: str, code: str, account_type: str, name: str) -> str:
    match_type, value = rule[0], rule[1]
    if match_type == "code_range":
        lo, hi = value
        return f"({number} IS NOT NULL AND {number} BETWEEN {lo} AND {hi})"
    if match_type == "code_prefix":
        return f"startswith({code}, {_sql_text(value)})"
    if match_type == "account_type":
        return f"lower(trim({account_type})) = {_sql_text(str(value).lower())}"
    if match_type == "account_name":
        return f"contains(lower({name}), {_sql_text(str(value).lower())})"
    raise ValueError(f"unknown match type {match_type!r}")


def rule_number_sql(rules, number: str, code: str, account_type: str, name: str) -> str:
    """SQL CASE giving the 1-based index of the first matching rule."""
    branches = " ".join(
        f"WHEN coalesce({_rule_sql(r, number, code, account_type, name)}, false) THEN {i}"
        for i, r in enumerate(rules, start=1))
    return f"CASE {branches} END"


RULE_SCHEMA = ("rule_no int, financial_statement string, bs_category string, bs_sub_category string, "
               "pl_category string, pl_sub_category string, grouping_label string, sort_order int, is_contra boolean")


def rules_frame(spark, rules=CLASSIFICATION_RULES) -> DataFrame:
    """The rule list's outputs as a small table keyed by rule number."""
    rows = []
    for i, r in enumerate(rules, start=1):
        fs, cat, sub = r[2], r[3], r[4]
        bs = fs == "BS"
        rows.append((i, fs, cat if bs else None, sub if bs else None, None if bs else cat, None if bs else sub,
                     r[5], int(r[6]), bool(r[7])))
    return spark.createDataFrame(rows, RULE_SCHEMA)


def classify_accounts(chart: DataFrame, rules=CLASSIFICATION_RULES) -> DataFrame:
    """One classified row per (entity_id, code) of the chart of accounts.

    Codes are normalised; blank codes (footer rows) are dropped.  A code
    listed more than once gives one row, and a rule matches it when it matches
    any of its chart rows.  The rule list compiles to one SQL ``CASE`` giving
    the first matching rule's number; the rule outputs come from a broadcast
    join with the rule table (one row per rule).
    """
    number = "(CASE WHEN code RLIKE '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$' THEN try_cast(code AS DOUBLE) END)"
    idx = rule_number_sql(rules, number, "code", "account_type", "account_name")
    rows = chart.select("entity_id", code_key("account_code").alias("code"), "account_type", "account_name").where("code <> ''")
    # The first rule that matches any row is the smallest of the rows' first rules.
    with_idx = rows.selectExpr("entity_id", "code", f"CAST({idx} AS INT) AS rule_no").groupBy("entity_id", "code").agg(
        F.min("rule_no").alias("rule_no"))
    table = F.broadcast(rules_frame(chart.sparkSession, rules))
    return with_idx.join(table, "rule_no", "left").selectExpr(
        "entity_id", "code", "financial_statement", "bs_category", "bs_sub_category", "pl_category",
        "pl_sub_category", "grouping_label", "coalesce(sort_order, 9999) AS sort_order",
        "coalesce(is_contra, false) AS is_contra", "rule_no",
    )


def moved_accounts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per entity, the accounts whose statement, category or sub-category differs between two classifications."""
    place = F.struct("financial_statement", "bs_category", "bs_sub_category", "pl_category", "pl_sub_category")
    old, new = before.select("entity_id", "code", place.alias("old")), after.select("entity_id", "code", place.alias("new"))
    return old.join(new, ["entity_id", "code"]).groupBy("entity_id").agg(
        F.count(F.when(~F.col("old").eqNullSafe(F.col("new")), 1)).alias("moved"))


def classification_summary(classified: DataFrame) -> DataFrame:
    """Accounts per (entity, statement, grouping label) with their codes."""
    return classified.groupBy("entity_id", "financial_statement", "grouping_label").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sort_array(F.collect_list("code")).alias("codes"),
        F.min("sort_order").alias("min_sort_order"),
    )


def unclassified_accounts(classified: DataFrame) -> DataFrame:
    """Chart accounts no rule matches."""
    return classified.where(F.col("rule_no").isNull()).select("entity_id", "code", is_numeric("code").alias("is_numeric"))


def extend_with_manual(classified: DataFrame, global_mappings: DataFrame) -> DataFrame:
    """Placement for unclassified accounts from users' global categories.

    ``global_mappings`` holds (code, category) of decisions without a source
    scope.  Accounts classified by a rule are never changed; 'Other' places
    nowhere.
    """
    placement = F.create_map(*[x for p in MANUAL_PLACEMENT for x in (F.lit(p[0]), F.array(*[F.lit(v) for v in p[1:]]))])
    unmatched = classified.where(F.col("rule_no").isNull()).select("entity_id", "code")
    joined = unmatched.join(global_mappings.select("code", "category"), "code")
    place = F.element_at(placement, F.col("category"))
    return joined.where(place.isNotNull()).select(
        "entity_id",
        "code",
        place.getItem(0).alias("financial_statement"),
        place.getItem(1).alias("category"),
        place.getItem(2).alias("sub_category"),
        F.concat(F.lit("User-Mapped — "), F.col("category")).alias("grouping_label"),
        F.lit(9999).alias("sort_order"),
    )
