"""Segregation of duties: journal entries approved by the user who created them.

Self-approval removes the independent review an approval control exists for. Conflicts by senior
roles (Controller, Approver) are reviewed first, since their entries get less second scrutiny.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcheck.functions.money import half_up_ratio, sql_half_up_ratio, sql_money, to_money
from spendcheck.operators.ranking import global_row_number

# Roles whose self-approved entries are reviewed first.
PRIORITY_ROLES = ("Controller", "Approver")


def is_self_approved(created_by: str = "created_by", approved_by: str = "approved_by") -> Column:
    """Creator equals approver, both present; a null on either side is never a conflict."""
    c, a = F.col(created_by), F.col(approved_by)
    return F.coalesce(c.isNotNull() & a.isNotNull() & (c == a), F.lit(False))


def sod_conflicts(journal: DataFrame) -> DataFrame:
    """Self-approved entries, repeated rows kept, all journal columns unchanged."""
    return journal.filter(is_self_approved())


def sod_rate(journal: DataFrame) -> DataFrame:
    """Conflicts, all entries and the conflict percent (half-up, 2 places; null with no entries)."""
    return journal.agg(
        F.count_if(is_self_approved()).cast("long").alias("conflicts"),
        F.count(F.lit(1)).cast("long").alias("total_entries"),
    ).withColumn("conflict_pct", half_up_ratio("conflicts", "total_entries"))


def _conflicts_by_user(journal: DataFrame, users: DataFrame) -> DataFrame:
    """Conflict count and amount at risk per creator, aggregated before meeting the user table;
    creators missing from the user table drop out here (they still count in ``sod_rate``)."""
    per_user = (
        sod_conflicts(journal)
        .groupBy("created_by")
        .agg(
            F.count(F.lit(1)).alias("conflict_count"),
            F.sum(to_money("amount")).cast("decimal(18,2)").alias("amount_at_risk"),
        )
    )
    dim = users.select("user_id", "user_name", "role", "department")
    return per_user.join(
        dim, per_user["created_by"] == dim["user_id"], "inner"
    ).select(
        "user_id",
        "user_name",
        "role",
        "department",
        F.col("conflict_count").cast("long"),
        "amount_at_risk",
    )


def sod_by_user(journal: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """The k users with the most conflicts (ties by user id), with name, role, department and the
    amount at risk (sum of non-null amounts)."""
    return (
        _conflicts_by_user(journal, users)
        .orderBy(F.col("conflict_count").desc(), F.col("user_id").asc())
        .limit(k)
    )


def sod_priority(
    journal: DataFrame, users: DataFrame, roles: Iterable[str] = PRIORITY_ROLES
) -> DataFrame:
    """Every user with a conflict in follow-up order: priority 1 for the given roles (exact
    match), else 2; then most conflicts first, then user id."""
    by_user = _conflicts_by_user(journal, users).withColumn(
        "priority",
        F.when(F.coalesce(F.col("role").isin(list(roles)), F.lit(False)), F.lit(1))
        .otherwise(F.lit(2))
        .cast("int"),
    )
    return global_row_number(
        by_user,
        [F.col("priority").asc(), F.col("conflict_count").desc(), F.col("user_id").asc()],
        name="review_rank",
    )


# Reference SQL (DuckDB) over views ``journal_entries`` and ``erp_users``; tests compare the
# operators with it.

SOD_CONFLICTS_SQL = """
SELECT * FROM journal_entries
WHERE created_by IS NOT NULL AND approved_by IS NOT NULL AND created_by = approved_by
"""

SOD_RATE_SQL = f"""
SELECT conflicts, total_entries, {sql_half_up_ratio("conflicts", "total_entries")} AS conflict_pct
FROM (SELECT count(*) FILTER (WHERE created_by = approved_by) AS conflicts,
             count(*) AS total_entries FROM journal_entries) AS a
"""

_SQL_BY_USER = f"""
SELECT u.user_id, u.user_name, u.role, u.department, count(*) AS conflict_count,
       CAST(sum({sql_money("j.amount")}) AS DECIMAL(18,2)) AS amount_at_risk
FROM ({SOD_CONFLICTS_SQL}) AS j JOIN erp_users AS u ON j.created_by = u.user_id
GROUP BY u.user_id, u.user_name, u.role, u.department
"""

SOD_BY_USER_SQL = f"""
SELECT * FROM ({_SQL_BY_USER}) AS b ORDER BY conflict_count DESC, user_id ASC LIMIT 10
"""

SOD_PRIORITY_SQL = f"""
WITH b AS (SELECT *, CASE WHEN role IN ('Controller', 'Approver') THEN 1 ELSE 2 END AS priority
           FROM ({_SQL_BY_USER}) AS x)
SELECT *, CAST(row_number() OVER (ORDER BY priority, conflict_count DESC, user_id) AS INTEGER)
          AS review_rank
FROM b
"""
