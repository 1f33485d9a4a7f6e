"""Departures and arrivals of docking stations, and how many bikes and free docks they call for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timeparse import start_hour, strip_blank
from ..sources.tables import TRIP_FIELDS
from .trips import START_CANDIDATES, find_columns

# Accepted headers for each column of a trip, in priority order.
STATION_CANDIDATES = {
    "start_time": START_CANDIDATES,
    "end_time": ["end date", "stop time", "ended at", "end time"],
    "start_station": ["start station number", "from station id", "start station id", "start station"],
    "end_station": ["end station number", "to station id", "end station id", "end station"],
}


def _hour_and_station(time: Column, station: Column, arrivals: int) -> Column:
    named = F.when(strip_blank(station) != "", strip_blank(station))
    return F.struct(named.alias("station_id"), start_hour(time).alias("hour"), F.lit(arrivals).alias("arrival"))


def station_hourly_flows(trip_files: DataFrame, trip_records: DataFrame) -> DataFrame:
    """(system_code, station_id, hour, departures, arrivals, net_flow) for hours with any of them.

    A line with a valid start time departs from its start station in its start hour, and arrives
    at its end station in its end hour if that is valid too.  Null and blank stations count for
    nothing.  Each line is read and parsed once and then counted under both of its keys, which
    Spark adds up before the shuffle.
    """
    places = find_columns(trip_files, STATION_CANDIDATES)
    fields = F.array(*[F.col(c) for c in TRIP_FIELDS])
    text = {c: F.when(F.col(c).isNotNull(), F.try_element_at(fields, F.col(c))) for c in STATION_CANDIDATES}
    lines = trip_records.select("system_code", "source_file", *TRIP_FIELDS).join(places, "source_file")
    ends = F.array(_hour_and_station(text["start_time"], text["start_station"], 0), _hour_and_station(text["end_time"], text["end_station"], 1))
    # An invalid start time leaves nothing to count, whatever the arrival says.
    counted = F.filter(F.transform(F.array(ends), lambda e: F.when(e[0]["hour"].isNotNull(), e))[0], lambda e: e["hour"].isNotNull() & e["station_id"].isNotNull())
    flows = lines.select("system_code", F.inline(counted)).groupBy("system_code", "station_id", "hour").agg(
        F.count_if(F.col("arrival") == 0).alias("departures"), F.count_if(F.col("arrival") == 1).alias("arrivals")
    )
    return flows.withColumn("net_flow", F.col("arrivals") - F.col("departures"))


def station_rebalancing_needs(trips: DataFrame) -> DataFrame:
    """Bikes and free docks that each station needs at the start of a day so that it never runs empty or full.

    ``trips`` is the typed trip table.  A station's balance starts every day at 0; arrivals raise
    it and departures lower it, those of the same moment together.  Moves are added up by moment
    before the shuffle, and the balance is followed within each hour first and then over a day's
    hours, so that a busy station's day isn't one task's work.
    """
    station = ["system_code", "station_id", "day"]
    moves = F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.col("started_at").alias("moment"), F.lit(0).alias("arrival")),
        F.struct(F.col("end_station_id").alias("station_id"), F.col("ended_at").alias("moment"), F.lit(1).alias("arrival")),
    )
    moments = (
        trips.select("system_code", F.inline(moves)).where("station_id is not null and moment is not null")
        .groupBy("system_code", "station_id", "moment")
        .agg(F.count_if(F.col("arrival") == 0).alias("departures"), F.count_if(F.col("arrival") == 1).alias("arrivals"))
        .withColumns({"day": F.to_date("moment"), "hour": F.hour("moment"), "change": F.col("arrivals") - F.col("departures")})
    )
    in_hour = Window.partitionBy(*station, "hour").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    hours = moments.withColumn("balance", F.sum("change").over(in_hour)).groupBy(*station, "hour").agg(
        *[F.sum(c).alias(c) for c in ("departures", "arrivals", "change")], F.min("balance").alias("lowest"), F.max("balance").alias("highest")
    )
    earlier = Window.partitionBy(*station).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    return hours.withColumn("before", F.coalesce(F.sum("change").over(earlier), F.lit(0))).groupBy(*station).agg(
        F.sum("departures").alias("departures"),
        F.sum("arrivals").alias("arrivals"),
        F.greatest(-F.min(F.col("before") + F.col("lowest")), F.lit(0)).alias("bikes_needed"),
        F.greatest(F.max(F.col("before") + F.col("highest")), F.lit(0)).alias("docks_needed"),
        F.sum("change").alias("net_change"),
    )
