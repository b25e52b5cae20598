"""Shared constants and default settings for the study."""

from dataclasses import dataclass
from datetime import date, timedelta
from itertools import combinations

SEED = 42

# Every snapshot repeats a contract's last trade until it trades again, so this pair identifies a trade.
TRADE_KEY = ("contract_symbol", "last_trade_ts")

# Every pricing model is fitted and evaluated per ticker and option type.
GROUP_KEY = ("ticker", "option_type")

BASE_FEATURES = ("strike", "implied_vol", "time_to_maturity", "risk_free_rate", "spot")
# Search interest, news score, volatility index and put-call volume ratio.
SIGNALS = ("gs", "sc", "vix", "pcr")
FEATURES = (*BASE_FEATURES, *SIGNALS)
LABEL = "last_price"

NO_SIGNALS = "none"
ALL_SIGNALS = "GS+SC+VIX+PCR"
# All 16 signal subsets, keyed by name: "none", "GS", "GS+SC" and so on, up to all four.
SIGNAL_SUBSETS = {
    "+".join(subset).upper() or NO_SIGNALS: subset
    for size in range(len(SIGNALS) + 1)
    for subset in combinations(SIGNALS, size)
}

# Market symbols for the volatility index and the Treasury bill yield. The yield is quoted in percent.
VOLATILITY_INDEX = "^VIX"
INTEREST_RATE = "^IRX"


@dataclass(frozen=True)
class StudyWindow:
    """The inclusive range of trade dates covered by the study.

    ``closes_before`` is the exclusive cutoff date for closing prices. It defaults to ``end``, because a study
    that ends today has no closing prices for today yet.
    """

    start: date = date(2025, 9, 12)
    end: date = date(2025, 12, 12)
    closes_before: date | None = None

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the study window ends on {self.end}, before its start on {self.start}"
            )

    @property
    def closes_end(self) -> date:
        return self.closes_before or self.end


@dataclass(frozen=True)
class Lookback:
    """A lookback period of sliding two-day news windows, one ending on each of the ``days`` days through ``anchor``."""

    anchor: date = date(2025, 12, 12)
    days: int = 90
    skip_weekends: bool = True

    def __post_init__(self) -> None:
        if self.days < 1:
            raise ValueError(f"a lookback needs at least one day, not {self.days}")

    @property
    def first_end(self) -> date:
        return self.anchor - timedelta(days=self.days - 1)
