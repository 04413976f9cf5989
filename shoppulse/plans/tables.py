"""Stored tables behind the dated reports.

Reports for a date open that date's partitions of a stored table. They never parse the
landed topics themselves. Streaming jobs keep such tables current where they run. Where
only landed inputs are at hand, a table is built from them once and found again for as
long as the inputs are the same files.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import SparkSession

from shoppulse.plans import table_path
from shoppulse.session import new_run_dir, shared_dir
from shoppulse.sinks.storage import file_states, list_dirs, make_dir


def stored_table(
    spark: SparkSession, data_dir: str, name: str, inputs: list[str], build: Callable[[SparkSession, str, str], None]
) -> str:
    """The path of table ``name``, which ``build(spark, data_dir, path)`` writes from ``inputs``.

    An empty folder notes where a finished table lies. Its name holds a digest of the
    input files' paths, sizes and times, so new or changed files lead to a new table.
    Two sessions that build one at once each write their own, and both are whole.
    """
    state = file_states(spark, [table_path(data_dir, item) for item in inputs])
    digest = hashlib.sha256(repr(state).encode()).hexdigest()[:32]
    notes = f"{shared_dir(spark)}/shoppulse-tables/{name}-{digest}"
    known = list_dirs(spark, notes)
    if known:
        return f"{shared_dir(spark)}/shoppulse-runs/{known[0]}"
    path = new_run_dir(spark, name)
    build(spark, data_dir, path)
    make_dir(spark, f"{notes}/{path.rsplit('/', 1)[1]}")
    return path
