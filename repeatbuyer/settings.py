"""The business parameters of an analysis."""

import math
from dataclasses import dataclass
from datetime import date, timedelta

SOURCE_FORMATS = ("csv", "xlsx", "both")


@dataclass(frozen=True)
class CampaignWindows:
    """Pre- and post-launch comparison windows. Defaults to the 2011 holiday season."""

    pre_start: date = date(2011, 9, 2)
    pre_end: date = date(2011, 10, 31)
    post_start: date = date(2011, 11, 1)
    post_end: date = date(2011, 12, 31)


@dataclass(frozen=True)
class Settings:
    """Business parameters that affect analysis results.

    Attributes:
        trading_start: First day of daily and monthly reports.
        as_of: Reference date for recency, age and churn. The system clock is never used.
        churn_days: A customer who is inactive for more than this many days is considered churned.
        rfm_weights: Relative weights of the recency, frequency and monetary scores in the
            combined score.
        campaign: Date windows for the single-campaign comparison.
        whole_end_days: Whether a campaign window includes all of its last day. By default it ends
            at 00:00 of that day.
        test_share: Fraction of each class held out as the test set during training.
        seed: Random seed for the train/test split and randomised models.
        date_formats: Fallback Spark datetime patterns, tried in order, for source invoice dates
            that are not formatted like ``2011-03-07 09:05:00``.
        source_format: Which source files to load: ``xlsx`` for workbooks, ``csv`` for all others,
            or ``both``. The rest are skipped and reported, so a file and its converted copy are
            not both loaded.
    """

    trading_start: date = date(2010, 12, 1)
    as_of: date = date(2011, 12, 9)
    churn_days: int = 90
    rfm_weights: tuple[float, float, float] = (0.4, 0.3, 0.3)
    campaign: CampaignWindows = CampaignWindows()
    whole_end_days: bool = False
    test_share: float = 0.2
    seed: int = 42
    date_formats: tuple[str, ...] = ()
    source_format: str = "csv"

    def __post_init__(self) -> None:
        if self.as_of < self.trading_start:
            raise ValueError(
                f"as_of {self.as_of} lies before trading_start {self.trading_start}"
            )
        if self.churn_days < 0:
            raise ValueError(f"churn_days must not be negative, got {self.churn_days}")
        if not 0 <= self.test_share < 1:
            raise ValueError(
                f"test_share must be at least 0 and below 1, got {self.test_share}"
            )
        if (
            len(self.rfm_weights) != 3
            or not 0 < sum(map(abs, self.rfm_weights)) < math.inf
        ):
            raise ValueError(
                f"rfm_weights must be three numbers, not all 0: {self.rfm_weights}"
            )
        if self.source_format not in SOURCE_FORMATS:
            raise ValueError(
                f"source_format must be one of {', '.join(SOURCE_FORMATS)}"
            )

    @property
    def trading_days(self) -> list[date]:
        """All dates from ``trading_start`` to ``as_of``, inclusive."""
        n_days = (self.as_of - self.trading_start).days + 1
        return [self.trading_start + timedelta(days=offset) for offset in range(n_days)]

    @property
    def month_ends(self) -> list[date]:
        """Month-end dates from ``trading_start`` to ``as_of``, inclusive."""
        return [day for day in self.trading_days if (day + timedelta(days=1)).day == 1]


DEFAULTS = Settings()
