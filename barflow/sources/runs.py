"""Versioned outputs, where each run replaces the previous one.

Each run writes a new numbered folder under the output path, and readers use the latest one that is marked as
complete. As a result, a failed run leaves the previous output intact, a job can replace the table it is reading,
and a mistyped path cannot overwrite existing data. Expiring old runs is left to the storage retention policy.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from barflow.errors import MissingInputError
from barflow.sources.files import Location

_RUN_NUMBER_DIGITS = 6
_RUN_GLOB = "run-" + "[0-9]" * _RUN_NUMBER_DIGITS


@contextmanager
def new_run(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new run folder, and commit it as the current output at `path` if the block exits without an error."""
    run_numbers = [
        int(folder[-_RUN_NUMBER_DIGITS:])
        for folder in Location(spark, path).glob(_RUN_GLOB)
    ]
    folder = f"{path}/run-{max(run_numbers, default=0) + 1:0{_RUN_NUMBER_DIGITS}d}"
    yield folder
    Location(spark, folder).mark_complete()


def resolve_run_path(spark: SparkSession, path: str, description: str = "input") -> str:
    """Return the latest complete run folder under `path`, or `path` itself if it is not versioned."""
    location = Location(spark, path)
    if not location.has_match(_RUN_GLOB):
        return location.require(description)
    runs = location.complete_folders(_RUN_GLOB)
    if not runs:
        raise MissingInputError(f"{description} at {path} was never written completely")
    return runs[-1]
