"""Column expressions for labelling repos, accounts and events."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from upswell.settings import COUNTED_EVENT_TYPES, UNKNOWN


def primary_language(languages: Column | str) -> Column:
    """Return the name of the language with the most bytes in an array of ``(name, bytes)`` structs.

    Null sizes sort last. Ties are broken by name ascending, nulls last. Returns null for a null or empty array.
    """

    def sort_key(entry: Column) -> Column:
        size, name = entry["bytes"], entry["name"]
        # The bitwise complement sorts sizes in descending order and, unlike negation, cannot overflow.
        return F.struct(
            size.isNull(), F.bitwise_not(size), name.isNull(), name.alias("name")
        )

    return F.array_min(F.transform(languages, sort_key))["name"]


def or_unknown(label: Column | str) -> Column:
    """Replace a null label with the ``UNKNOWN`` placeholder."""
    return F.coalesce(label, F.lit(UNKNOWN))


def owner_of(repo_name: Column | str) -> Column:
    """Extract the owner from an ``owner/repo`` name, or return the full name if it has no slash."""
    return F.substring_index(repo_name, "/", 1)


def normalize_name(name: Column | str) -> Column:
    """Trim spaces and lowercase ASCII letters so that inconsistently formatted names match."""
    return F.translate(F.trim(name), string.ascii_uppercase, string.ascii_lowercase)


def matches_measure(measure: str) -> Column:
    """Check whether a staged event has the event type counted by ``measure``, e.g. ``stars``."""
    return F.col("event_type") == COUNTED_EVENT_TYPES[measure]
