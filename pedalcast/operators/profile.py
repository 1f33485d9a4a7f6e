"""Hour-of-day demand profile of any trip feed over a fixed hour range."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.riders import CASUAL, REGISTERED, rider_class
from ..functions.rounding import round_ratio
from ..functions.timeparse import floor_to_hour


def hour_of_day_profile(trips: DataFrame, first_hour: str, last_hour: str) -> DataFrame:
    """Rounded mean casual, registered and total trips per hour of day over a spine.

    ``trips`` has ``started_at`` (timestamp_ntz) and ``member_text``.  Trips are counted
    per wall-clock hour; every hour from ``first_hour`` to ``last_hour`` counts, with 0
    when it has no trip, and trips outside the range are ignored.  Means are rounded to
    one decimal, halves away from zero.
    """
    counted = (
        trips.filter(F.col("started_at").isNotNull())
        .select(floor_to_hour(F.col("started_at")).alias("hour"), rider_class(F.col("member_text")).alias("c"))
        .groupBy("hour")
        .agg(
            F.count_if(F.col("c") == CASUAL).alias("casual"),
            F.count_if(F.col("c") == REGISTERED).alias("registered"),
        )
    )
    spine = (
        trips.sparkSession.range(1)
        .select(
            F.explode(
                F.sequence(
                    F.lit(first_hour).cast("timestamp_ntz"),
                    F.lit(last_hour).cast("timestamp_ntz"),
                    F.expr("INTERVAL 1 HOUR"),
                )
            ).alias("hour")
        )
    )
    dense = spine.join(counted, "hour", "left").select(
        F.hour("hour").alias("hour_of_day"),
        F.coalesce("casual", F.lit(0)).alias("casual"),
        F.coalesce("registered", F.lit(0)).alias("registered"),
    )
    return dense.groupBy("hour_of_day").agg(
        round_ratio(F.sum(F.col("casual") + F.col("registered")), F.count(F.lit(1)), 1).alias("avg_total"),
        round_ratio(F.sum("casual"), F.count(F.lit(1)), 1).alias("avg_casual"),
        round_ratio(F.sum("registered"), F.count(F.lit(1)), 1).alias("avg_registered"),
    )
