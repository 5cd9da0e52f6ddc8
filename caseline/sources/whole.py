"""Folders that are replaced as a whole or not at all.

The new content of ``reports/week`` is written to ``_reports/next/week`` and then takes its place
by renames; the old folder moves below ``_reports/earlier``, where it stays until someone clears
it. A job that stops during the write leaves the old folder as it was. One that stops between the
two renames leaves a complete new folder, which ``finish_replacement`` puts in place.

File systems without a quick rename of folders (some object stores) copy instead, which takes
longer but keeps these promises.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def _places(path: str) -> tuple[str, str, str]:
    """Where the next, the current and an earlier content of ``path`` stand."""
    parent, name = path.rstrip("/").rsplit("/", 1)
    above, _, folder = parent.rpartition("/")
    # A folder at the top of a store has nothing above it that could hold its neighbour.
    beside = f"{above}/_{folder}" if above and not above.endswith("/") else f"{parent}/_replaced"
    return f"{beside}/next/{name}", path.rstrip("/"), f"{beside}/earlier/{name}-{uuid.uuid4().hex}"


def _file_system(spark: SparkSession, path: str):
    make = spark._jvm.org.apache.hadoop.fs.Path
    return make(path).getFileSystem(spark._jsc.hadoopConfiguration()), make


def _move(files, make, source: str, target: str) -> None:
    files.mkdirs(make(target).getParent())
    if not files.rename(make(source), make(target)):
        raise OSError(f"could not move {source} to {target}")


def finish_replacement(spark: SparkSession, path: str) -> bool:
    """Puts a complete new folder in place if a stop left ``path`` missing; says whether ``path`` exists."""
    following, current, _ = _places(path)
    files, make = _file_system(spark, path)
    if not files.exists(make(current)) and files.exists(make(f"{following}/_SUCCESS")):
        _move(files, make, following, current)
    return files.exists(make(current))


def replace_folder(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Replaces what stands at ``path`` by what ``write`` stores in the folder it is given.

    ``write`` must use Spark's overwrite mode, so that what an earlier stop left there goes.
    """
    following, current, earlier = _places(path)
    files, make = _file_system(spark, path)
    replaces = finish_replacement(spark, path)
    write(following)
    if replaces:
        _move(files, make, current, earlier)
    _move(files, make, following, current)
