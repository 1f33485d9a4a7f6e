"""Rider classification of the free-text rider type field."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CASUAL = "casual"
REGISTERED = "registered"
OTHER = "other"


def rider_class(raw: Column) -> Column:
    """casual / registered / other from the raw rider text.

    The lower-cased text containing ``casual`` is casual; otherwise containing ``member``,
    ``registered`` or ``subscriber`` is registered (so ``Non-member`` is registered);
    anything else, null included, is other.
    """
    t = F.lower(raw)
    registered = t.contains("member") | t.contains("registered") | t.contains("subscriber")
    return (
        F.when(t.contains("casual"), F.lit(CASUAL))
        .when(registered, F.lit(REGISTERED))
        .otherwise(F.lit(OTHER))
    )
