"""Calendar features and the observed US federal holiday calendar.

Everything works on ``timestamp_ntz`` wall-clock hours, so no session time zone or
daylight-saving rule can move a value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Season of each month: Mar-May spring (1), Jun-Aug summer (2), Sep-Nov fall (3),
# Dec-Feb winter (4).
SEASONS = ["spring", "summer", "fall", "winter"]
SEASON_MONTHS = {"spring": (3, 4, 5), "summer": (6, 7, 8), "fall": (9, 10, 11), "winter": (12, 1, 2)}
# Parts of the day by hour: 6-9 morning_rush, 10-15 midday, 16-19 evening_rush, else night.
TIMES_OF_DAY = ["morning_rush", "midday", "evening_rush", "night"]
# Weekday labels for day_of_week 0 (Monday) to 6.
DAY_LABELS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def season(month: Column) -> Column:
    return (
        F.when(month.isin(*SEASON_MONTHS["spring"]), "spring")
        .when(month.isin(*SEASON_MONTHS["summer"]), "summer")
        .when(month.isin(*SEASON_MONTHS["fall"]), "fall")
        .otherwise("winter")
    )


def season_code(season_name: Column) -> Column:
    return (F.array_position(F.array(*[F.lit(s) for s in SEASONS]), season_name)).cast("tinyint")


def time_of_day(hour_of_day: Column) -> Column:
    return (
        F.when(hour_of_day.between(6, 9), "morning_rush")
        .when(hour_of_day.between(10, 15), "midday")
        .when(hour_of_day.between(16, 19), "evening_rush")
        .otherwise("night")
    )


def day_of_week(ts: Column) -> Column:
    """Monday 0 .. Sunday 6."""
    return F.weekday(ts).cast("smallint")


def day_label(dow: Column) -> Column:
    return F.element_at(F.array(*[F.lit(d) for d in DAY_LABELS]), (dow + 1).cast("int"))


def category_rank(values: list[str], c: Column) -> Column:
    """1-based position of ``c`` in a fixed display order (null when absent)."""
    pos = F.array_position(F.array(*[F.lit(v) for v in values]), c).cast("int")
    return F.when(pos > 0, pos)


def year_spine_bounds(year: int) -> tuple[str, str]:
    return f"{year}-01-01 00:00:00", f"{year}-12-31 23:00:00"


def hours_in_year(year: int) -> int:
    leap = year % 4 == 0 and (year % 100 != 0 or year % 400 == 0)
    return 24 * (366 if leap else 365)


def _observed(d: Column) -> Column:
    """Saturday holidays are observed on Friday, Sunday holidays on Monday."""
    dow = F.dayofweek(d)  # 1 = Sunday, 7 = Saturday
    return F.when(dow == 7, F.date_sub(d, 1)).when(dow == 1, F.date_add(d, 1)).otherwise(d)


def _nth_weekday(year: Column, month: int, day_name: str, nth: int) -> Column:
    first = F.next_day(F.date_sub(F.make_date(year, F.lit(month), F.lit(1)), 1), day_name)
    return F.date_add(first, 7 * (nth - 1))


def _last_monday_of_may(year: Column) -> Column:
    return F.next_day(F.make_date(year, F.lit(5), F.lit(24)), "Mon")


def holiday_calendar(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """Observed US federal holidays whose observed date falls in [first_year, last_year].

    Fixed-date holidays (1 Jan, 19 Jun from 2021, 4 Jul, 11 Nov, 25 Dec) move to the
    nearest weekday; the others are the 3rd Monday of January (from 1986) and February,
    the last Monday of May, the 1st Monday of September, the 2nd Monday of October and
    the 4th Thursday of November.  Rule years one either side of the range are generated
    so that, e.g., 1 January falling on a Saturday is observed on the previous 31 December.
    The result is one row per date: at most 11 per year, a tiny bounded table.
    """
    y = F.col("rule_year").cast("int")
    rules = [
        ("new_years_day", _observed(F.make_date(y, F.lit(1), F.lit(1))), F.lit(True)),
        ("martin_luther_king_day", _nth_weekday(y, 1, "Mon", 3), y >= 1986),
        ("presidents_day", _nth_weekday(y, 2, "Mon", 3), F.lit(True)),
        ("memorial_day", _last_monday_of_may(y), F.lit(True)),
        ("juneteenth", _observed(F.make_date(y, F.lit(6), F.lit(19))), y >= 2021),
        ("independence_day", _observed(F.make_date(y, F.lit(7), F.lit(4))), F.lit(True)),
        ("labor_day", _nth_weekday(y, 9, "Mon", 1), F.lit(True)),
        ("columbus_day", _nth_weekday(y, 10, "Mon", 2), F.lit(True)),
        ("veterans_day", _observed(F.make_date(y, F.lit(11), F.lit(11))), F.lit(True)),
        ("thanksgiving", _nth_weekday(y, 11, "Thu", 4), F.lit(True)),
        ("christmas_day", _observed(F.make_date(y, F.lit(12), F.lit(25))), F.lit(True)),
    ]
    entries = F.array(
        *[
            F.struct(F.lit(name).alias("holiday_name"), d.alias("holiday_date"), active.alias("active"))
            for name, d, active in rules
        ]
    )
    years = spark.range(first_year - 1, last_year + 2).withColumnRenamed("id", "rule_year")
    return (
        years.select(F.inline(entries))
        .filter(F.col("active") & F.year("holiday_date").between(first_year, last_year))
        .groupBy("holiday_date")
        .agg(F.min("holiday_name").alias("holiday_name"))
    )
