"""Daily distinct-account sketches per language, stored to estimate reach over any date range without reading events."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from upswell.operators import sketches
from upswell.settings import DEFAULTS
from upswell.sources.tables import LANGUAGE_SKETCHES
from upswell.sources.warehouse import Warehouse


def store_sketches(
    warehouse: Warehouse,
    staged_events: DataFrame,
    languages: DataFrame,
    days: Sequence[date] | None = None,
) -> None:
    """Overwrite the sketches for the given days, or the whole table if ``days`` is None."""
    daily_sketches = sketches.build_language_sketches(staged_events, languages)
    if days is None:
        warehouse.replace_all(LANGUAGE_SKETCHES, daily_sketches)
    else:
        warehouse.replace_days(LANGUAGE_SKETCHES, daily_sketches, days)


def read_language_reach(
    warehouse: Warehouse, window_days: int = DEFAULTS.lookback_days
) -> DataFrame:
    """Estimate distinct accounts per language for each stored day and for the ``window_days`` ending on that day."""
    return sketches.estimate_language_reach(
        warehouse.read(LANGUAGE_SKETCHES), window_days
    )
