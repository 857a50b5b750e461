"""Current and historical repo metadata tables, maintained from the change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upswell.operators.metadata_changes import (
    build_all_states,
    changes_to_states,
    get_latest_states,
    build_metadata_history,
    snapshots_to_states,
)
from upswell.sources.inputs import Inputs
from upswell.sources.tables import REPO_METADATA, REPO_METADATA_HISTORY
from upswell.sources.warehouse import Warehouse

# The current table is merge-on-read, with a base ("settled") and a delta ("recent") layer. Merges only append to the
# delta, and readers take each repo's latest state. The delta is compacted into the base once it exceeds either limit.
_SETTLED, _RECENT = "settled", "recent"
_MAX_DELTA_RATIO = 0.25
_MAX_EXTRA_FILES = 64


def load_snapshots(warehouse: Warehouse, inputs: Inputs) -> None:
    """Initialize the current table from the snapshots. Previously merged changes take precedence."""
    _merge_states(warehouse, snapshots_to_states(inputs.languages, inputs.licenses))


def merge_changes(warehouse: Warehouse, changes: DataFrame) -> None:
    """Apply one batch of inserts, updates and deletes. Batches may overlap, be replayed or arrive out of order."""
    _merge_states(warehouse, changes_to_states(changes))


def merge_change_feed(
    warehouse: Warehouse, changes: DataFrame, batch_count: int
) -> None:
    """Merge a backlog of changes in batches by ``change_id`` range, committing after each batch."""
    if batch_count < 1:
        raise ValueError("batches must be at least 1")
    min_id, max_id = changes.agg(F.min("change_id"), F.max("change_id")).first()
    if min_id is None:
        return
    stride = (max_id - min_id) // batch_count + 1
    for start in range(min_id, max_id + 1, stride):
        merge_changes(
            warehouse,
            changes.filter(
                F.col("change_id").between(start, min(start + stride - 1, max_id))
            ),
        )


def read_current_metadata(warehouse: Warehouse) -> DataFrame:
    """Return the current language, license and last change time of each non-deleted repo."""
    present_states = _read_current_states(warehouse).filter("is_present")
    return present_states.select(
        "repo_name", "primary_language", "license", "changed_at"
    )


def rebuild_history(warehouse: Warehouse, inputs: Inputs) -> None:
    """Rebuild the history table from the snapshots and the full change feed."""
    states = build_all_states(
        inputs.languages, inputs.licenses, inputs.table("repo_changes")
    )
    warehouse.replace_all(REPO_METADATA_HISTORY, build_metadata_history(states))


def _merge_states(warehouse: Warehouse, states: DataFrame) -> None:
    if not warehouse.partitions(REPO_METADATA):
        warehouse.overwrite_partitions(
            REPO_METADATA,
            get_latest_states(states).withColumn("layer", F.lit(_SETTLED)),
        )
        return
    warehouse.append(
        REPO_METADATA, get_latest_states(states).withColumn("layer", F.lit(_RECENT))
    )
    base, delta = _read_layers(warehouse)
    extra_files = len(delta.inputFiles()) - len(base.inputFiles())
    if (
        extra_files > _MAX_EXTRA_FILES
        or delta.count() > _MAX_DELTA_RATIO * base.count()
    ):
        # A failure between these two writes leaves some states in both layers. This is safe: reads deduplicate them.
        warehouse.overwrite_partitions(
            REPO_METADATA,
            _read_current_states(warehouse).withColumn("layer", F.lit(_SETTLED)),
        )
        warehouse.drop_partitions(REPO_METADATA, [{"layer": _RECENT}])


def _read_current_states(warehouse: Warehouse) -> DataFrame:
    """Return the latest state of each repo across both layers.

    Only repos in the delta layer are deduplicated. When the delta is small, the remaining repos avoid a shuffle.
    """
    base, delta = _read_layers(warehouse)
    merged_states = get_latest_states(
        base.join(delta, "repo_name", "left_semi").unionByName(delta)
    )
    return base.join(delta, "repo_name", "left_anti").unionByName(merged_states)


def _read_layers(warehouse: Warehouse) -> list[DataFrame]:
    return [
        warehouse.read(REPO_METADATA).filter(F.col("layer") == name).drop("layer")
        for name in (_SETTLED, _RECENT)
    ]
