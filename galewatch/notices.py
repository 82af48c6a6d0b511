"""Report input records that a job skipped or rejected."""

import logging

from pyspark.sql import DataFrame

from galewatch.plans.checkpoints import Measured, measure

MAX_LOGGED_EXAMPLES = 10

log = logging.getLogger("galewatch")


def report(df: DataFrame, description: str, path: str | None = None) -> Measured:
    """Log the row count and a sample if `df` has rows, and write them all to `path` if given.

    The output is overwritten even when `df` is empty, so it never holds rows from an earlier run.
    """
    measured = measure(df)
    if path is not None:
        measured.rows.write.mode("overwrite").json(path, ignoreNullFields=False)
    if measured.count:
        examples = [row.asDict() for row in measured.rows.take(MAX_LOGGED_EXAMPLES)]
        path_note = f" (all listed in {path})" if path else ""
        log.warning(
            "%s: %d%s, such as %s", description, measured.count, path_note, examples
        )
    return measured
