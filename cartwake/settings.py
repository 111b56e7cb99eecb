"""Batch report settings and default job parameters."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

# Daily clicks on a single ad that get a user banned, and the batch interval after which bans take effect.
BAN_THRESHOLD = 100
BATCH_SECONDS = 5

# Click trend sliding window: window duration, slide interval, and bucket size within each window.
WINDOW_SECONDS = 60
SLIDE_SECONDS = 10
BUCKET_SECONDS = 10

# Train/test split date: models are trained on earlier data and evaluated on data from this day onward.
HOLDOUT_START = "2025-03-24"

# Cutoff timestamp for building the retargeting audience.
AUDIENCE_CUT_OFF = "2025-03-31 00:00:00"

# Page ids of the checkout funnel, from the home page through cart and order to payment.
CHECKOUT_PAGES = (1, 2, 3, 4, 5, 6, 7)

DEFAULT_SETTINGS = json.dumps(
    {
        "startDate": "2025-03-04",
        "endDate": "2025-03-29",
        "targetPageFlow": ",".join(map(str, CHECKOUT_PAGES)),
    }
)
ALL_DATES_SETTINGS = json.dumps({"targetPageFlow": ",".join(map(str, CHECKOUT_PAGES))})

_PAGE_ID_PATTERN = re.compile(r"0|-?[1-9][0-9]*")


@dataclass(frozen=True)
class ReportSettings:
    """The date range and page flow of a report. A missing or empty date leaves that end of the range unbounded."""

    start_date: str | None = None
    end_date: str | None = None
    page_flow: str | None = None

    @classmethod
    def from_json(cls, text: str) -> ReportSettings:
        """Read ``{"startDate": ..., "endDate": ..., "targetPageFlow": "1,2,3"}``, ignoring other members."""
        parsed = json.loads(text, parse_int=str, parse_float=str)
        if not isinstance(parsed, dict):
            raise ValueError("report settings must be a JSON object")
        values = [parsed.get(key) for key in ("startDate", "endDate", "targetPageFlow")]
        if not all(value is None or isinstance(value, str) for value in values):
            raise ValueError(
                "startDate, endDate and targetPageFlow must be text or null"
            )
        return cls(*values)

    @classmethod
    def of(cls, settings: ReportSettings | str) -> ReportSettings:
        """Parse a JSON string, or return an existing instance unchanged."""
        return cls.from_json(settings) if isinstance(settings, str) else settings

    @property
    def pages(self) -> list[int | None]:
        """The flow's page ids in order. Items that are not canonical 64-bit integers are ``None`` and never match."""
        items = self.page_flow.split(",") if self.page_flow else []
        return [
            (
                int(item)
                if _PAGE_ID_PATTERN.fullmatch(item) and -(2**63) <= int(item) < 2**63
                else None
            )
            for item in items
        ]

    @property
    def hops(self) -> list[tuple[int, int]]:
        """The distinct transitions between consecutive pages in the flow."""
        pages = self.pages
        return [
            pair for pair in dict.fromkeys(zip(pages, pages[1:])) if None not in pair
        ]
