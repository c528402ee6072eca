"""What a folder currently holds, named by one small file.

Data is written to new folders first.  A numbered pointer file then names the
folders that count, and the highest number is the current state, so any number
of tables change together, readers never find a half-written state, and a new
application finds what an earlier one stored.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

from tripmart.sources import storage

FOLDER = "current"


def _numbers(spark: SparkSession, location: str) -> list[int]:
    folder = f"{location}/{FOLDER}"
    names = storage.files_under(spark, folder) if storage.exists(spark, folder) else []
    return sorted(int(name.removesuffix(".json")) for name in names if name.removesuffix(".json").isdigit())


def _path(location: str, number: int) -> str:
    return f"{location}/{FOLDER}/{number:09d}.json"


def history(spark: SparkSession, location: str) -> list[tuple[dt.datetime, dict[str, Any]]]:
    """Every state since the first, oldest first, with the time from which it counted."""
    states = [json.loads(storage.read_text(spark, _path(location, number))) for number in _numbers(spark, location)]
    return [(dt.datetime.fromisoformat(state["since"]), state["holds"]) for state in states]


def current(spark: SparkSession, location: str) -> dict[str, Any]:
    """Names and what they stand for now: a folder relative to ``location``, or several as a list."""
    numbers = _numbers(spark, location)
    return json.loads(storage.read_text(spark, _path(location, numbers[-1])))["holds"] if numbers else {}


def switch(spark: SparkSession, location: str, changes: dict[str, Any], since: dt.datetime | None = None) -> None:
    """Point the changed names to their new folders, all at once; other names stay.

    Two writers that switch at the same moment claim the same number, and the
    later one fails instead of undoing the earlier one's work.  ``since`` is the
    time of the switch, now unless given.
    """
    number = (_numbers(spark, location) or [0])[-1] + 1
    since = since or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    state = {"since": since.isoformat(), "holds": current(spark, location) | changes}
    written, final = f"{location}/{FOLDER}/_{uuid.uuid4().hex}", _path(location, number)
    storage.write_text(spark, written, json.dumps(state, indent=1, sort_keys=True))
    if storage.exists(spark, final):
        raise OSError(f"another writer has switched {location}")
    storage.rename(spark, written, final)
