"""Run identity: who loads, when, and under which run id.

Audit columns (user, timestamp) are injected by the caller once per run instead of
being read from the clock inside each operator, so a rerun of the same run writes
identical rows and outputs can be compared across engines.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass


@dataclass(frozen=True)
class RunInfo:
    """Identity of one warehouse run."""

    user: str
    ts: _dt.datetime
    run_date: _dt.date

    @property
    def run_id(self) -> str:
        return f"{self.user}-{self.run_date.isoformat()}"


DEFAULT_RUN = RunInfo(
    user="etl",
    ts=_dt.datetime(2021, 1, 1, 0, 0, 0),
    run_date=_dt.date(2021, 1, 1),
)
