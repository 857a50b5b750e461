"""Business rules for trend scoring and alerting."""

from dataclasses import dataclass

# Activity columns and the event types that they count.
COUNTED_EVENT_TYPES = {
    "pushes": "PushEvent",
    "pull_requests": "PullRequestEvent",
    "issues": "IssuesEvent",
    "stars": "WatchEvent",
    "forks": "ForkEvent",
}

# Weight of each measure's z-score in the trend score.
SCORE_WEIGHTS = {"events": 0.6, "actors": 0.3, "stars": 0.1}

# Alert severities in descending order, and the minimum thresholds for high and medium.
SEVERITIES = ("high", "medium", "low")
REPO_SEVERITY_THRESHOLDS = {
    "high": {"z_events": 6.0, "growth_events_ratio": 10.0},
    "medium": {"z_events": 4.0, "growth_events_ratio": 5.0},
}
LANGUAGE_SEVERITY_THRESHOLDS = {
    "high": {"avg_trend_score": 6.0},
    "medium": {"avg_trend_score": 4.0},
}

# Placeholder for a missing repo language or license.
UNKNOWN = "Unknown"


@dataclass(frozen=True)
class TrendSettings:
    """Tunable parameters for the daily job.

    Attributes:
        lookback_days: Number of preceding calendar days in the baseline window.
        min_events: Minimum daily event count for a repo to be scored.
        z_low: Minimum event z-score that triggers a repo alert.
        growth_low: Minimum event growth ratio that triggers a repo alert.
        max_repo_alerts: Maximum number of repo alerts per day.
        max_language_alerts: Maximum number of language alerts per day.
        top_count: Number of entries in the top repo and top language lists.
    """

    lookback_days: int = 14
    min_events: int = 50
    z_low: float = 3.0
    growth_low: float = 3.0
    max_repo_alerts: int = 50
    max_language_alerts: int = 20
    top_count: int = 5

    def __post_init__(self) -> None:
        for name in ("lookback_days", "top_count"):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")
        for name in ("min_events", "max_repo_alerts", "max_language_alerts"):
            if getattr(self, name) < 0:
                raise ValueError(f"{name} must not be negative")


DEFAULTS = TrendSettings()
