"""Remove erased accounts from the tables written by streaming jobs."""

from upswell.operators.skew import SkewAwareLookup
from upswell.plans.raw_tier import delete_erased_rows
from upswell.settings import TrendSettings
from upswell.sources import tables
from upswell.sources.inputs import Inputs
from upswell.sources.warehouse import Warehouse
from upswell.streaming.live_trends import RUNNING_ACTIVITY, replace_live_alerts
from upswell.streaming.signals import build_star_burst_aggregate


def erase_from_streams(
    warehouse: Warehouse,
    inputs: Inputs,
    erased_accounts: SkewAwareLookup,
    settings: TrendSettings,
    min_burst_stars: int,
) -> None:
    """Recompute live activity, alerts and star bursts without the erased accounts, then delete those accounts' rows.

    Rows are deleted last so that an interrupted run can still identify the affected days. Threshold crossings and
    hourly language activity store no logins, so their counts are unchanged.
    """
    affected_days = RUNNING_ACTIVITY.leave_out(warehouse, erased_accounts)
    if affected_days and warehouse.was_created(tables.LIVE_REPO_ALERTS):
        replace_live_alerts(warehouse, inputs, settings, affected_days)
    build_star_burst_aggregate(min_burst_stars).leave_out(warehouse, erased_accounts)
    for table in (
        tables.ACTIVITY_PARTIALS,
        tables.STAR_PARTIALS,
        tables.UNIQUE_EVENTS,
        tables.REJECTED_EVENTS,
    ):
        delete_erased_rows(warehouse, table, erased_accounts)
