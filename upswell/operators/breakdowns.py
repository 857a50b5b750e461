"""All activity, trending or not, broken down by language and license."""

import operator
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from upswell.operators.activity import REPO_DAY_KEY, sum_columns, count_by_event_type
from upswell.operators.dimension import deduplicate_repo_metadata
from upswell.operators.skew import SkewAwareLookup
from upswell.scratch import materialize
from upswell.settings import UNKNOWN
from upswell.tasks import small_tasks

# Placeholder for a rolled-up dimension in the cube.
ALL_VALUES = "*"

_DIMENSIONS = ("event_date", "primary_language", "license")
_MEMBERS_PER_EVENT = 2


def build_activity_cube(
    staged: DataFrame, languages: DataFrame, licenses: DataFrame
) -> DataFrame:
    """Count events, stars, and exact distinct repos and actors for all grouping sets of day, language and license.

    ``level`` has a y/n flag per dimension. A built-in ``cube`` with two distinct counts would shuffle 24 copies of each
    event. Instead, each member (repo or actor) is counted only in its first cell within a group. This makes distinct
    counts additive, so only the cell totals are replicated to all eight levels.

    Each task sorts its members' cells three times, so the cube is materialized eagerly using small tasks.
    """
    with small_tasks(staged.sparkSession, _MEMBERS_PER_EVENT * staged.count()):
        return materialize(_build_cube(staged, languages, licenses))


def _build_cube(
    staged: DataFrame, languages: DataFrame, licenses: DataFrame
) -> DataFrame:
    metadata_lookup = SkewAwareLookup(
        deduplicate_repo_metadata(languages, licenses), "repo_name"
    )
    events = metadata_lookup.join(
        staged.select(*REPO_DAY_KEY, "actor_login", "event_type"), "left"
    )
    member_cells = (
        events.fillna(UNKNOWN, ["primary_language", "license"])
        .selectExpr(
            "*", "stack(2, repo_name, true, actor_login, false) AS (member, is_repo)"
        )
        .groupBy("member", "is_repo", *_DIMENSIONS)
        .agg(F.count("*").alias("events"), *count_by_event_type(["stars"]))
    )
    first_cell_flags = _flag_first_cell_in_group(
        Window.partitionBy("member", "is_repo")
    )
    cells = (
        member_cells.withColumns(first_cell_flags)
        .groupBy("is_repo", *_DIMENSIONS)
        .agg(
            *sum_columns("events", "stars"),
            *[F.count_if(level).alias(level) for level in first_cell_flags]
        )
        .unpivot(
            ["is_repo", *_DIMENSIONS, "events", "stars"],
            list(first_cell_flags),
            "level",
            "members",
        )
    )
    group_cols = [
        F.when(F.substring("level", pos, 1) == "y", F.col(name).cast("string"))
        .otherwise(ALL_VALUES)
        .alias(name)
        for pos, name in enumerate(_DIMENSIONS, start=1)
    ]
    cube = cells.groupBy("level", *group_cols).agg(
        F.expr("sum(events) FILTER (WHERE is_repo) AS events"),
        F.expr("sum(stars) FILTER (WHERE is_repo) AS stars"),
        F.expr("sum(members) FILTER (WHERE is_repo) AS repos"),
        F.expr("sum(members) FILTER (WHERE NOT is_repo) AS actors"),
    )
    return cube.withColumnRenamed("event_date", "event_day")


def _flag_first_cell_in_group(member_window: WindowSpec) -> dict[str, Column]:
    """Return one flag per level that marks the member's first cell in each group.

    Every subset of the three dimensions is a prefix of one of their three rotations, so three sort orders are enough.
    """
    first_cell_flags = {}
    for offset in range(len(_DIMENSIONS)):
        order = _DIMENSIONS[offset:] + _DIMENSIONS[:offset]
        previous = {
            name: F.lag(name).over(member_window.orderBy(*order)) for name in order
        }
        changes = [
            previous["event_date"].isNull(),
            *[previous[name] != F.col(name) for name in order],
        ]
        for prefix_length, has_changed in enumerate(accumulate(changes, operator.or_)):
            level = "".join(
                "y" if name in order[:prefix_length] else "n" for name in _DIMENSIONS
            )
            first_cell_flags.setdefault(level, has_changed)
    return first_cell_flags


def compute_language_weights(languages: DataFrame) -> DataFrame:
    """Compute each language's share of a repo's bytes across all its rows, ignoring entries without a name or size."""
    entries = (
        languages.select("repo_name", F.inline("language")).dropna().filter("bytes > 0")
    )
    per_language = entries.groupBy("repo_name", F.col("name").alias("language"))
    sizes = per_language.agg(F.sum(F.col("bytes").cast("double")).alias("size"))
    weight = F.col("size") / F.sum("size").over(Window.partitionBy("repo_name"))
    return sizes.select("repo_name", "language", weight.alias("weight"))


def allocate_activity_by_language(
    activity: DataFrame, languages: DataFrame
) -> DataFrame:
    """Allocate each repo's daily events and stars across its languages, in proportion to code size."""
    fill_values = {"language": UNKNOWN, "weight": 1.0}
    weighted = activity.join(
        compute_language_weights(languages), "repo_name", "left"
    ).fillna(fill_values)
    per_language = weighted.groupBy("event_date", "language").agg(
        F.count("*").alias("repos"),
        F.sum(F.col("weight") * F.col("events_total")).alias("weighted_events"),
        F.sum(F.col("weight") * F.col("stars")).alias("weighted_stars"),
    )
    day_events = F.sum("weighted_events").over(Window.partitionBy("event_date"))
    return per_language.withColumn("day_share", F.col("weighted_events") / day_events)
