"""DataFrame helpers shared by the text operators."""

from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from upswell.functions.names import quoted_column, temp_column_name
from upswell.llm.columns import row_key
from upswell.scratch import materialize, materialize_with_metrics
from upswell.session import with_setting


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which Spark deletes shuffle files after each write instead of at garbage collection."""
    return with_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def materialize_to_scratch(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a table in the shared scratch folder, so that it is computed only once."""
    with shuffle_cleanup(df.sparkSession):
        return materialize(df)


def materialize_and_count(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Like ``materialize_to_scratch``, but also count the rows, or only those matching ``condition`` if given."""
    with shuffle_cleanup(df.sparkSession):
        table, metrics = materialize_with_metrics(
            df, count=F.count("*") if condition is None else F.count_if(condition)
        )
    return table, metrics["count"]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Compute a struct once and add its fields as columns."""
    temp_name = temp_column_name()
    df = df.withColumn(temp_name, struct)
    return df.withColumns(
        {
            field: F.col(temp_name)[field]
            for field in df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def left_join_lookup(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    join: Callable[..., DataFrame] | None = None,
) -> DataFrame:
    """Left join the non-key columns of ``lookup_df``, which must be unique on ``key``. Unmatched rows get nulls."""
    join_key = temp_column_name()
    temp_names = {
        name: temp_column_name() for name in lookup_df.columns if name != "key"
    }
    left = df.withColumn(join_key, key)
    right = lookup_df.withColumnsRenamed({"key": join_key, **temp_names})
    joined = (join or DataFrame.join)(left, right, [join_key], "left")
    return joined.withColumns(
        {name: F.col(temp_name) for name, temp_name in temp_names.items()}
    ).drop(join_key, *temp_names.values())


def apply_preserving_columns(
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    overrides: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Apply ``transform`` and select only the input columns, restoring their values unless listed in ``overrides``."""
    backups = {name: temp_column_name() for name in df.columns}
    result = transform(
        df.withColumns(
            {backup: quoted_column(name) for name, backup in backups.items()}
        )
    )
    return result.select(
        *[
            (overrides or {}).get(name, F.col(backup)).alias(name)
            for name, backup in backups.items()
        ]
    )


def select_one_per_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one document for each row key in the ``key`` column of ``keys_df``.

    Ties between rows with the same key are broken by the other columns, so the result is deterministic.
    """
    join_key = temp_column_name()
    row_number_col = temp_column_name()
    tiebreaker = F.to_json(
        F.struct(*[quoted_column(name) for name in docs.columns if name != "text"])
    )
    # Cast to the right side's exact key type so that the window and the join share one shuffle of the texts.
    keyed = docs.withColumn(join_key, row_key().cast(keys_df.schema["key"].dataType))
    row_number = F.row_number().over(
        Window.partitionBy(join_key).orderBy(tiebreaker, F.isnull("text"))
    )
    deduplicated = keyed.withColumn(row_number_col, row_number).filter(
        F.col(row_number_col) == 1
    )
    return deduplicated.join(
        keys_df.select(F.col("key").alias(join_key)), join_key, "left_semi"
    ).drop(join_key, row_number_col)
