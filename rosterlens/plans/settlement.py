"""What people are still owed, or were overpaid, once late corrections and late pay changes are known.

A month is paid at the start of the next one, from what was recorded until
then. Hours and pay rates are therefore kept in two columns, as payday saw
them and as they are now, and pass through the same steps side by side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.functions.spread import spread
from rosterlens.model import Roster
from rosterlens.plans.corrections import as_messages

_DAY = 86_400_000_000  # in microseconds


def _month(day: Column | str) -> Column:
    return F.trunc(day, "month")


def _recorded_in(moment: str) -> Column:
    """The first day of the month, in UTC, in which something was recorded; NULL for what was stored from the start."""
    return _month(F.date_from_unix_date(F.floor(F.unix_micros(moment) / _DAY).cast("int")))


def _on_payday(recorded: str) -> Column:
    """Whether something was recorded before the month of ``shift_date`` was paid."""
    return F.col(recorded).isNull() | (_recorded_in(recorded) <= _month("shift_date"))


def _hours(r: Roster, corrections: DataFrame) -> DataFrame:
    """Hours per person and day: ``paid_hours`` as payday saw them and ``due_hours`` as they are now."""
    values = ("staff_id", "shift_date", "hours_worked")
    columns = ("shift_id", "recorded_at", "correction_id", "op", *values)
    messages = as_messages(r.shifts).select(*columns).unionByName(corrections.select(*columns))
    in_order = Window.partitionBy("shift_id").orderBy("recorded_at", "correction_id", "op", *values)
    versions = spread(messages, r.shift_rows, "shift_id").select(
        "*", F.lead(F.lit(1)).over(in_order).isNull().alias("is_last"), F.lead("recorded_at").over(in_order).alias("replaced_at")
    )
    settled = _on_payday("recorded_at") & (F.col("is_last") | ~_on_payday("replaced_at"))
    hours = {"paid_hours": F.when(settled, F.col("hours_worked")), "due_hours": F.when(F.col("is_last"), F.col("hours_worked"))}
    rows = (
        versions.filter("op = 'upsert'")
        .select("staff_id", "shift_date", *[value.alias(name) for name, value in hours.items()])
        .dropna(subset=["staff_id", "shift_date"])
        .dropna("all", subset=list(hours))
    )
    return spread(rows, r.shift_rows, "staff_id", "shift_date").groupBy("staff_id", "shift_date").agg(*[F.sum(name).alias(name) for name in hours])


def _rates(staff: DataFrame, updates: DataFrame) -> DataFrame:
    """Pay rates by the ``shift_date`` from which they count: ``paid_rate`` for paydays and ``due_rate`` as known now.

    The rate in force is the greatest so far: the one that starts last, then
    the one recorded last. A payday knows the changes recorded up to its
    month, so for paydays a late change counts from the first day of the month
    that recorded it.
    """
    stored = staff.select("staff_id", F.lit(None).cast("date").alias("start"), F.lit(None).cast("timestamp").alias("updated_at"), "hourly_rate")
    changes = stored.unionByName(updates.select("staff_id", F.col("effective_date").alias("start"), "updated_at", "hourly_rate"))
    for_payday, rate = F.col("for_payday"), F.struct("start", "updated_at", "hourly_rate")
    return (
        changes.withColumn("for_payday", F.explode(F.array(F.lit(True), F.lit(False))))
        .groupBy("staff_id", F.when(for_payday, F.greatest("start", _recorded_in("updated_at"))).otherwise(F.col("start")).alias("shift_date"))
        .agg(F.max(F.when(for_payday, rate)).alias("paid_rate"), F.max(F.when(~for_payday, rate)).alias("due_rate"))
    )


def pay_settlement(r: Roster, corrections: DataFrame, updates: DataFrame) -> DataFrame:
    """Per person and month, what was ``paid``, what was ``due`` and the ``balance``, where the two differ.

    An assignment earns its hours times the rate in force on its date. Those
    without a person, date, hours or rate earn nothing. Messages and changes
    may come in any order and more than once.
    """
    rates, hours = _rates(r.staff, updates).withColumn("side", F.lit(0)), _hours(r, corrections).withColumn("side", F.lit(1))
    both = spread(rates.unionByName(hours, allowMissingColumns=True), r.shift_rows, "staff_id")
    # A day is priced by the rates that count from it or from an earlier day.
    so_far = Window.partitionBy("staff_id").orderBy(F.asc_nulls_first("shift_date"), "side").rowsBetween(Window.unboundedPreceding, 0)
    priced = both.select(
        "staff_id", _month("shift_date").alias("month_start"), "side",
        *[(F.col(f"{kind}_hours") * F.max(f"{kind}_rate").over(so_far)["hourly_rate"]).alias(kind) for kind in ("paid", "due")],
    ).filter("side = 1")
    sums = [F.coalesce(F.sum(kind), F.lit(0)).cast("decimal(25,3)").alias(kind) for kind in ("paid", "due")]
    settled = priced.groupBy("staff_id", "month_start").agg(*sums)
    return settled.filter("paid <> due").withColumn("balance", (F.col("due") - F.col("paid")).cast("decimal(25,3)"))


# Equivalent SQL (DuckDB) over views named after the tables: every month's payday looks at all messages again.
PAY_SETTLEMENT_SQL = """
WITH v AS (
  SELECT shift_id, staff_id, shift_date, hours_worked, 'upsert' AS op, NULL::TIMESTAMP AS recorded_at, -1 AS correction_id FROM (SELECT DISTINCT * FROM shifts)
  UNION ALL
  SELECT shift_id, staff_id, shift_date, hours_worked, op, recorded_at, correction_id FROM (SELECT DISTINCT * FROM shift_corrections)),
months AS (SELECT DISTINCT date_trunc('month', shift_date)::DATE AS month_start FROM v WHERE shift_date IS NOT NULL),
paydays AS (
  SELECT month_start, 'paid' AS kind, (month_start + INTERVAL 1 MONTH)::TIMESTAMP AS moment FROM months
  UNION ALL SELECT month_start, 'due', TIMESTAMP '9999-01-01' FROM months),
state AS (
  SELECT p.*, v.* FROM paydays p JOIN v ON v.recorded_at IS NULL OR v.recorded_at < p.moment
  QUALIFY row_number() OVER (PARTITION BY p.month_start, p.kind, v.shift_id ORDER BY v.recorded_at DESC NULLS LAST, v.correction_id DESC) = 1),
lines AS (
  SELECT * FROM state WHERE op = 'upsert' AND date_trunc('month', shift_date) = month_start AND staff_id IS NOT NULL AND hours_worked IS NOT NULL),
rates AS (
  SELECT staff_id, NULL::DATE AS effective_date, NULL::TIMESTAMP AS updated_at, hourly_rate FROM staff
  UNION ALL SELECT DISTINCT staff_id, effective_date, updated_at, hourly_rate FROM staff_updates),
priced AS (
  SELECT l.staff_id, l.month_start, l.kind, l.hours_worked * r.hourly_rate AS pay FROM lines l
  JOIN rates r ON l.staff_id = r.staff_id AND (r.effective_date IS NULL OR (r.effective_date <= l.shift_date AND r.updated_at < l.moment))
  QUALIFY row_number() OVER (PARTITION BY l.kind, l.shift_id, l.month_start ORDER BY r.effective_date DESC NULLS LAST, r.updated_at DESC) = 1),
totals AS (
  SELECT staff_id, month_start, coalesce(sum(pay) FILTER (WHERE kind = 'paid'), 0)::DECIMAL(25,3) AS paid,
         coalesce(sum(pay) FILTER (WHERE kind = 'due'), 0)::DECIMAL(25,3) AS due
  FROM priced GROUP BY ALL)
SELECT *, (due - paid)::DECIMAL(25,3) AS balance FROM totals WHERE paid <> due
"""
