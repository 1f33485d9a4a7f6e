"""Weather measurement cleaning, unit conversion and apparent temperature."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_measurement(raw: Column) -> Column:
    """Keep only digits, '.' and '-', then read a decimal; unreadable text gives null.

    ``46s`` -> 46, ``1e3`` -> 13, ``*`` -> null, ``1.2.3`` -> null, ``10-15`` -> null.
    """
    kept = F.regexp_replace(raw, r"[^0-9.\-]", "")
    ok = kept.rlike(r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$")
    return F.when(ok, kept.cast("double"))


def fahrenheit_to_celsius(f: Column) -> Column:
    """(F - 32) * 5 / 9, in this operation order."""
    return (f - F.lit(32.0)) * F.lit(5.0) / F.lit(9.0)


def mph_to_kmh(mph: Column) -> Column:
    return mph * F.lit(1.60934)


def apparent_temperature(temp: Column, rhum: Column, wspd: Column) -> Column:
    """temp + 0.33 e - 0.70 wspd - 4 with e = rhum/100 * 6.105 * exp(17.27 temp / (237.7 + temp)).

    Wind is taken in the unit the master stores (km/h).
    """
    e = rhum / F.lit(100.0) * F.lit(6.105) * F.exp(F.lit(17.27) * temp / (F.lit(237.7) + temp))
    return temp + F.lit(0.33) * e - F.lit(0.70) * wspd - F.lit(4.0)
