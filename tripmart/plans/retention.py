"""Clean-up after repeated publishing.

Every build leaves its tables in folders of their own, and a warehouse folder's
pointer files say from when to when each build was the current one.  Builds that
were superseded long ago have no readers left; the folders that only they name are
removed.  Folders that a kept build shares stay, so its readers never notice.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from tripmart.sources import pointer, storage

KEEP_DAYS = 30


@dataclass
class PastBuild:
    """One state of a warehouse folder: its tables, when it counted, and whether its time is over."""

    since: dt.datetime
    until: dt.datetime | None
    holds: dict[str, Any]
    expired: bool


def builds(spark: SparkSession, location: str, now: dt.datetime, keep_days: int = KEEP_DAYS) -> list[PastBuild]:
    """All builds of a warehouse folder, oldest first; expired once superseded for ``keep_days`` days."""
    states = pointer.history(spark, location)
    ends = [since for since, _ in states[1:]] + [None] * bool(states)
    limit = now - dt.timedelta(days=keep_days)
    return [PastBuild(since, until, holds, until is not None and until <= limit) for (since, holds), until in zip(states, ends, strict=True)]


def _folders(build: PastBuild) -> set[str]:
    found = set()
    for version in build.holds.values():
        found |= {version} if isinstance(version, str) else {piece["folder"] for piece in version}
    return found


def expire_builds(spark: SparkSession, location: str, now: dt.datetime, keep_days: int = KEEP_DAYS) -> tuple[list[str], list[str]]:
    """Remove the folders that only expired builds name.

    Returns the removed folders and those left for their owner: the library
    removes nothing that an earlier application wrote.  A second call changes nothing.
    """
    past = builds(spark, location, now, keep_days)
    needed = set().union(*(_folders(build) for build in past if not build.expired))
    over = sorted(set().union(*(_folders(build) for build in past if build.expired)) - needed)
    base = storage.qualify(spark, location).rstrip("/")
    there = [folder for folder in over if storage.exists(spark, f"{base}/{folder}")]
    removed = [folder for folder in there if storage.made_here(f"{base}/{folder}")]
    for folder in removed:
        storage.remove_created(spark, f"{base}/{folder}")
    return removed, [folder for folder in there if folder not in removed]
