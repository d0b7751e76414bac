"""The chance that a person misses an upcoming assignment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.measures import count_true
from rosterlens.model import Roster

CUTOFF = dt.date(2024, 10, 1)
#: A person's own record counts fully only beside this many expected absences.
STEADYING_ABSENCES = 100


def absence_forecast(r: Roster, cutoff: dt.date = CUTOFF, steadying: float = STEADYING_ABSENCES) -> DataFrame:
    """The chance of absence for each assignment from ``cutoff`` on, learnt from attendance before it.

    The absence rate of the day of the week is the start. Its odds are then
    multiplied by the person's absences over those that the same days of the
    week would give anyone, both raised by ``steadying``: a short record moves
    the forecast little. People without a record get the rate of the day.
    Nothing that is known only after the assignment is read from upcoming rows.
    """
    day = F.dayofweek("shift_date").alias("day")
    earlier = r.distinct_shifts(
        "staff_id", "shift_date", "absent_flag", where=(F.col("shift_date") < F.lit(cutoff)) & F.col("absent_flag").isNotNull()
    )
    record = earlier.groupBy("staff_id", day).agg(F.count(F.lit(1)).alias("n"), count_true("absent_flag").alias("absent"))
    days = record.groupBy("day").agg(((F.sum("absent") + 1) / (F.sum("n") + 2)).alias("rate"))  # seven rows at most
    people = (
        record.filter(F.col("staff_id").isNotNull())
        .join(F.broadcast(days), "day")
        .groupBy("staff_id")
        .agg(((F.sum("absent") + steadying) / (F.sum(F.col("n") * F.col("rate")) + steadying)).alias("tendency"))
    )
    upcoming = r.distinct_shifts("staff_id", "shift_date", where=F.col("shift_date") >= F.lit(cutoff))
    rated = upcoming.withColumn("day", F.dayofweek("shift_date")).join(F.broadcast(days), "day", "left").join(people, "staff_id", "left")
    rate = F.coalesce("rate", F.lit(0.5))
    odds = rate / (1 - rate) * F.coalesce("tendency", F.lit(1.0))
    return rated.select("shift_id", "shift_date", (odds / (1 + odds)).alias("absence_probability"))
