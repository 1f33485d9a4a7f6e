"""Trip ingest: per-file header resolution, line parsing, counts, audit and guards.

Every trip file has its own CSV header, and ``trip_records`` keeps each line's fields by
position (``f01`` .. ``f12``).  Header resolution therefore happens once per file, in a
narrow projection of ``trip_files``; lines then pick their start and rider fields by the
resolved positions.  Nothing ever binds columns by name across files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.riders import CASUAL, OTHER, REGISTERED, rider_class
from ..functions.timeparse import start_hour
from ..sources.tables import TRIP_FIELDS

# Accepted headers for the trip start time, in priority order.
START_CANDIDATES = ["start_time", "start time", "startdate", "start date", "started_at", "starttime"]
# Accepted headers for the rider type, in priority order.
MEMBER_CANDIDATES = ["member_type", "member type", "usertype", "user type", "rider_type", "rider type"]
# A file fails the ingest when its share of unmapped rider types is strictly above this.
MAX_OTHER_SHARE = 0.05


class IngestError(RuntimeError):
    """Raised when the ingest cannot go on (unresolved headers, too many unmapped riders)."""


def normalize_header(c: Column) -> Column:
    """Lower-case and delete every character that is not a letter or a digit."""
    return F.regexp_replace(F.lower(c), r"[^\p{L}\p{N}]", "")


def _best_header(headers: Column, candidates: list[str]) -> Column:
    """Struct (rank, neg_pos, header, position) of the header the candidate list picks.

    The first candidate (lowest rank) wins; among headers normalizing alike, the last one
    in header order wins (largest position, i.e. smallest ``neg_pos``).
    """
    cand = F.array(*[normalize_header(F.lit(c)) for c in candidates])
    scored = F.transform(
        headers,
        lambda h, i: F.struct(
            F.array_position(cand, normalize_header(h)).cast("int").alias("rank"),
            (-i).cast("int").alias("neg_pos"),
            h.alias("header"),
            (i + 1).cast("int").alias("position"),
        ),
    )
    return F.array_min(F.filter(scored, lambda s: s["rank"] > 0))


def detect_trip_columns(trip_files: DataFrame) -> DataFrame:
    """One row per trip file: which header holds the start time and which the rider type.

    Columns: source_file, system_code, start_column, start_position, member_column,
    member_position (1-based; null when no candidate matches).
    """
    best = trip_files.select(
        "source_file",
        "system_code",
        _best_header(F.col("header_names"), START_CANDIDATES).alias("s"),
        _best_header(F.col("header_names"), MEMBER_CANDIDATES).alias("m"),
        "header_names",
    )
    return best.select(
        "source_file",
        "system_code",
        F.col("s.header").alias("start_column"),
        F.col("s.position").alias("start_position"),
        F.col("m.header").alias("member_column"),
        F.col("m.position").alias("member_position"),
        "header_names",
    )


def find_columns(trip_files: DataFrame, candidates: dict[str, list[str]]) -> DataFrame:
    """(source_file, ...): for each name in ``candidates`` the 1-based position of its column in each file, or null."""
    places = [_best_header(F.col("header_names"), headers)["position"].alias(name) for name, headers in candidates.items()]
    return trip_files.select("source_file", *places)


def require_resolved_columns(detected: DataFrame) -> None:
    """Fail when any file lacks a start or rider column, naming all such files and their headers."""
    bad = detected.filter(F.col("start_position").isNull() | F.col("member_position").isNull())
    rows = bad.select("source_file", "header_names").orderBy("source_file").collect()
    if rows:
        listing = "; ".join(f"{r.source_file}: {list(r.header_names or [])}" for r in rows)
        raise IngestError(f"No start-time or no rider-type column in {len(rows)} file(s): {listing}")


def resolve_trip_lines(trip_records: DataFrame, detected: DataFrame) -> DataFrame:
    """Trip lines with their start text, rider text, start hour, validity and rider class.

    The per-file positions are joined to the lines; Spark picks the join by the file table's size.
    """
    positions = detected.select("source_file", "start_position", "member_position")
    fields = F.array(*[F.col(c) for c in TRIP_FIELDS])
    lines = trip_records.select("record_id", "system_code", "source_file", "line_no", *TRIP_FIELDS).join(
        positions, "source_file", "left"
    )
    start_text = F.when(F.col("start_position").isNotNull(), F.try_element_at(fields, F.col("start_position")))
    member_text = F.when(F.col("member_position").isNotNull(), F.try_element_at(fields, F.col("member_position")))
    picked = lines.select(
        "record_id",
        "system_code",
        "source_file",
        "line_no",
        start_text.alias("start_text"),
        member_text.alias("member_text"),
    )
    return picked.withColumns(
        {"hour": start_hour(F.col("start_text")), "rider_class": rider_class(F.col("member_text"))}
    )


def _class_counts() -> list[Column]:
    return [
        F.count_if(F.col("rider_class") == CASUAL).alias("casual_count"),
        F.count_if(F.col("rider_class") == REGISTERED).alias("registered_count"),
        F.count_if(F.col("rider_class") == OTHER).alias("other_count"),
    ]


def _drop_invalid_group(agg: DataFrame) -> DataFrame:
    """Removes the group of invalid lines (null hour) after aggregating.

    The test is on an aggregate output (the count of non-null hours), which the optimizer
    cannot push below the aggregate, so the parse runs once per line, in the projection
    that feeds the aggregate.
    """
    return agg.filter(F.col("_valid") > 0).drop("_valid")


def file_hour_counts(lines: DataFrame) -> DataFrame:
    """Valid lines counted per (system_code, source_file, hour) and rider class.

    This is the one aggregate over the large table that both the file audit and the
    hourly counts are derived from; Spark combines map-side before the shuffle, so the
    shuffle carries at most one row per file-hour from each task.
    """
    agg = lines.groupBy("system_code", "source_file", "hour").agg(*_class_counts(), F.count("hour").alias("_valid"))
    return _drop_invalid_group(agg)


def hourly_trip_counts(lines: DataFrame) -> DataFrame:
    """Trips started per (system_code, hour): casual_count and registered_count.

    One row per system-hour with at least one valid line, including hours outside the
    year and hours whose lines are all ``other``.
    """
    agg = lines.groupBy("system_code", "hour").agg(
        F.count_if(F.col("rider_class") == CASUAL).alias("casual_count"),
        F.count_if(F.col("rider_class") == REGISTERED).alias("registered_count"),
        F.count("hour").alias("_valid"),
    )
    return _drop_invalid_group(agg)


def hourly_counts_from_file_hours(fhc: DataFrame) -> DataFrame:
    """Hourly counts summed from per-file-hour counts (lines of one hour in several files add up)."""
    return fhc.groupBy("system_code", "hour").agg(
        F.sum("casual_count").cast("long").alias("casual_count"),
        F.sum("registered_count").cast("long").alias("registered_count"),
    )


def file_class_counts(fhc: DataFrame) -> DataFrame:
    return fhc.groupBy("source_file").agg(
        F.sum("casual_count").cast("long").alias("casual"),
        F.sum("registered_count").cast("long").alias("registered"),
        F.sum("other_count").cast("long").alias("other"),
    )


def trip_file_audit(detected: DataFrame, fhc: DataFrame) -> DataFrame:
    """Per trip file: detected columns, valid lines per rider class, and the other ratio.

    ``fhc`` is :func:`file_hour_counts`.  Files without valid lines report zeros.
    """
    counts = file_class_counts(fhc)
    joined = detected.join(counts, "source_file", "left").fillna(0, ["casual", "registered", "other"])
    total = F.col("casual") + F.col("registered") + F.col("other")
    return joined.select(
        F.col("source_file").alias("trip_file"),
        "system_code",
        "start_column",
        "member_column",
        F.struct(
            F.col("casual").cast("long").alias("casual"),
            F.col("registered").cast("long").alias("registered"),
            F.col("other").cast("long").alias("other"),
        ).alias("member_counts"),
        F.when(total > 0, F.round(F.col("other") / total, 6)).otherwise(F.lit(0.0)).alias("other_ratio"),
    )


def unmapped_ratio_guard(audit: DataFrame, max_share: float = MAX_OTHER_SHARE) -> DataFrame:
    """Files whose unrounded other share is strictly above ``max_share``."""
    other = F.col("member_counts.other")
    valid = F.col("member_counts.casual") + F.col("member_counts.registered") + other
    share = F.when(valid > 0, other / valid).otherwise(F.lit(0.0))
    return audit.select(
        "trip_file",
        "system_code",
        other.cast("long").alias("other_lines"),
        valid.cast("long").alias("valid_lines"),
        share.alias("other_share"),
    ).filter(F.col("other_share") > F.lit(max_share))


def enforce_unmapped_guard(guard: DataFrame) -> None:
    """Raise naming all offending files when the guard has any row."""
    rows = guard.orderBy("trip_file").collect()
    if rows:
        listing = ", ".join(f"{r.trip_file} ({r.other_lines} of {r.valid_lines} lines)" for r in rows)
        raise IngestError(f"Rider types are neither casual nor registered too often in {len(rows)} file(s): {listing}")


def member_value_mapping(lines: DataFrame) -> DataFrame:
    """Each distinct raw rider text of the valid lines, its class, and how many lines carry it."""
    counted = lines.groupBy("member_text").agg(F.count("hour").alias("lines"))
    return counted.filter(F.col("lines") > 0).select(
        "member_text", rider_class(F.col("member_text")).alias("rider_class"), "lines"
    )


def quarantine_unparsed_trips(lines: DataFrame) -> DataFrame:
    """Lines whose start text is missing or not a valid date-time, kept with the raw text."""
    return lines.filter(F.col("hour").isNull()).select(
        "record_id", "system_code", "source_file", "line_no", "start_text"
    )
