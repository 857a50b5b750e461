"""Top-N and ranking helpers for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from upswell.functions.scores import round_score

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def order_by_score_desc(score_col: str, *tiebreakers: str) -> list[Column]:
    """Return sort expressions for the rounded score descending, then the tiebreaker columns ascending."""
    return [round_score(score_col).desc(), *map(F.col, tiebreakers)]


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based rank in ``place``.

    Groups are pre-limited so that no task has to process a whole large group. For small limits Spark applies a window
    group limit before the shuffle; for larger ones this function does the equivalent per input partition.
    """

    def rank_and_limit(
        candidates: DataFrame, partition_cols: Sequence[Column | str]
    ) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return candidates.withColumn("place", rank).filter(F.col("place") <= limit)

    if limit >= int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        df = rank_and_limit(df, [*group_cols, F.spark_partition_id()])
    return rank_and_limit(df, group_cols)


def collect_by_rank(item: Column) -> Column:
    """Collect ``item`` from the output of ``top_n_per_group`` into an array ordered by ``place``."""
    return F.sort_array(F.collect_list(F.struct("place", item.alias("item"))))["item"]


def first_by(value_col: Column | str, *order: Column | str) -> Column:
    """Return ``value_col`` from the first row by ``order``. Unlike a window, this allows map-side aggregation."""
    return F.min_by(value_col, F.struct(*order))


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return the non-null ``value_col`` with the highest ``count_col`` in the group, breaking ties by lowest value."""
    return F.min_by(
        value_col,
        F.when(F.isnotnull(value_col), F.struct(-F.col(count_col), value_col)),
    )
