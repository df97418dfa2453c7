"""Results that are replaced as a whole, so that readers always find one complete.

A location ``L`` holds numbered generations, and readers use the highest::

    L/gen-<n>/...        a complete result
    L/_staging-<id>/     the next one being written (hidden from Spark's readers)

A new generation is written beside the others and published by one rename: a
run that stops at any moment leaves the earlier result as it was. One writer
at a time is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from voltcensus.sources.fs import FileSystem

GENERATION_PREFIX = "gen-"

# Generations that this process has published, oldest first, by location.
_published: dict[str, list[str]] = {}


def generation(location: str, number: int) -> str:
    return f"{location.rstrip('/')}/{GENERATION_PREFIX}{number:09d}"


def current_generation(spark: SparkSession, location: str) -> str | None:
    """The directory that readers of ``location`` use, or None if it has none yet."""
    names = [n for n in FileSystem(spark, location).list_names(location) if n.startswith(GENERATION_PREFIX)]
    return f"{location.rstrip('/')}/{max(names)}" if names else None


def require_generation(spark: SparkSession, location: str) -> str:
    """The directory that readers of ``location`` use; raise if nothing has been published there."""
    current = current_generation(spark, location)
    if current is None:
        raise FileNotFoundError(f"nothing has been published at {location}")
    return current


def publish(spark: SparkSession, location: str, write: Callable[[str], object], *, keep_earlier: bool = False) -> str:
    """Make what ``write(folder)`` puts into a new folder the next generation of ``location``.

    If ``write`` fails its folder is removed. Of the generations that this
    process published, only the last two stay, so that readers that have begun
    can finish; those of earlier processes stay until someone deletes them,
    and so do all with ``keep_earlier``.
    """
    files, staging = FileSystem(spark, location), f"{location.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    try:
        write(staging)
    except BaseException:
        if files.exists(staging):
            files.delete_own(staging)
        raise
    current = current_generation(spark, location)
    number = int(current.rpartition(GENERATION_PREFIX)[2]) + 1 if current else 0
    files.rename(staging, generation(location, number))
    if not keep_earlier:
        own = _published.setdefault(files.qualify(location), [])
        own.append(generation(location, number))
        while len(own) > 2:
            files.delete_own(own.pop(0))
    return generation(location, number)
