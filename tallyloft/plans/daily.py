"""Daily NPS pipeline: replicate the day's responses, then publish the score."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from datetime import date

from tallyloft.plans.replication import Replication
from tallyloft.plans.summaries import publish_nps_summary
from tallyloft.warehouse.tables import Table

log = logging.getLogger(__name__)

RETRY_PAUSE_SECONDS = 180


def run_nps_day(
    replication: Replication,
    summary_table: Table,
    run_date: date,
    retry_pause: float = RETRY_PAUSE_SECONDS,
) -> None:
    """Upsert the responses for ``run_date`` into the warehouse, then publish their NPS from there.

    A failed step is retried once; a second failure aborts the run with that error. Both steps are
    idempotent, so a restart can safely begin at the first.
    """
    _retry_once("replicate", lambda: replication.days(run_date), retry_pause)
    _retry_once(
        "publish",
        lambda: publish_nps_summary(replication.target.read(), summary_table, run_date),
        retry_pause,
    )


def _retry_once(name: str, step: Callable[[], object], delay: float) -> None:
    try:
        step()
    except Exception as exc:
        log.warning(
            "%s failed with %s; retrying in %g s", name, type(exc).__name__, delay
        )
        time.sleep(delay)
        step()
