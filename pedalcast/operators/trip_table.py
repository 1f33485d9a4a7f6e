"""One typed trip table from trip files whose columns differ."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.riders import rider_class
from ..functions.timeparse import strip_blank, trip_time
from ..sources.tables import TRIP_FIELDS
from .stations import STATION_CANDIDATES
from .trips import MEMBER_CANDIDATES, START_CANDIDATES, find_columns

# Accepted headers for each column of the trip table, in priority order.
TRIP_CANDIDATES = {
    "started_at": START_CANDIDATES,
    "ended_at": STATION_CANDIDATES["end_time"],
    "duration_seconds": ["duration", "trip duration", "duration sec"],
    "start_station_id": STATION_CANDIDATES["start_station"],
    "start_station_name": ["start station name", "from station name", "start station"],
    "end_station_id": STATION_CANDIDATES["end_station"],
    "end_station_name": ["end station name", "to station name", "end station"],
    "bike_id": ["bike number", "bike id", "bike"],
    "rider_class": MEMBER_CANDIDATES,
}


def _plain_text(raw: Column) -> Column:
    return F.nullif(strip_blank(raw), F.lit(""))


def _plain_number(raw: Column) -> Column:
    """A decimal number that may hold commas between its digits; other text is null."""
    digits = strip_blank(F.translate(raw, ",", ""))
    return F.when(digits.rlike(r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"), digits.try_cast("double"))


def standard_trips(trip_files: DataFrame, trip_records: DataFrame) -> DataFrame:
    """Every trip line with a valid start time, typed; repeated lines stay.

    Where a file has no column for a value, or the value can't be read, it is null.  A column
    that holds the station's id isn't taken for its name as well.
    """
    places = find_columns(trip_files, TRIP_CANDIDATES)
    for end in ("start", "end"):
        places = places.withColumn(f"{end}_station_name", F.nullif(F.col(f"{end}_station_name"), F.col(f"{end}_station_id")))
    fields = F.array(*[F.col(c) for c in TRIP_FIELDS])
    texts = [F.when(F.col(c).isNotNull(), F.try_element_at(fields, F.col(c))).alias(c) for c in TRIP_CANDIDATES]
    typed = {"started_at": trip_time, "ended_at": trip_time, "duration_seconds": _plain_number, "rider_class": rider_class}
    values = [typed.get(c, _plain_text)(F.col(c)).alias(c) for c in (
        "started_at", "ended_at", "duration_seconds", "start_station_id", "start_station_name", "end_station_id", "end_station_name", "bike_id", "rider_class",
    )]
    lines = trip_records.select("record_id", "system_code", "source_file", *TRIP_FIELDS).join(places, "source_file")
    found = lines.select("record_id", "system_code", "source_file", *texts)
    # A plain filter would be pushed into the join, and every start time parsed twice.
    valid = F.filter(F.array(F.struct(*values)), lambda trip: trip["started_at"].isNotNull())
    return found.select("record_id", "system_code", "source_file", F.inline(valid))
