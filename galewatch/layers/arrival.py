"""Row arrival order, which determines the row a load keeps when deduplicating by key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A derived run ID combines epoch seconds with a discriminator that has this many possible values.
RUNS_PER_SECOND = 2**25
_MAX_SECONDS = 2**38 - 1


def derive_run_id(
    epoch_seconds: Column | int, discriminator: Column | int
) -> Column | int:
    """Derive a time-ordered ID for a run that has none. `discriminator` must be non-negative."""
    return epoch_seconds * RUNS_PER_SECOND + discriminator % RUNS_PER_SECOND


def get_position_columns(df: DataFrame) -> list[str]:
    """Return the lineage columns that order rows within a run."""
    return ["seq"] if "seq" in df.columns else ["record_id", "day_pos"]


def position_in_run(df: DataFrame) -> Column:
    """Return a sort key that orders rows within a run."""
    position_cols = get_position_columns(df)
    return (
        F.struct(*position_cols) if len(position_cols) > 1 else F.col(position_cols[0])
    )


def arrival_order(df: DataFrame) -> Column:
    """Return a sort key that orders rows by run, then by position within the run."""
    return F.struct("run_id", *get_position_columns(df))


def with_derived_run_id(df: DataFrame) -> DataFrame:
    """Add a content-derived `run_id` to rows that have position columns but no run ID.

    The ID increases with the latest extraction time. It is deterministic, so a ledger can
    recognize a replayed delivery and distinguish it from other deliveries.
    """
    epoch_seconds = F.expr(
        "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', max(extracted_at))"
    )
    clamped_seconds = F.least(F.greatest(epoch_seconds, F.lit(0)), F.lit(_MAX_SECONDS))
    [run_id] = df.agg(
        derive_run_id(clamped_seconds, content_digest(*df.columns))
    ).first()
    position_cols = get_position_columns(df)
    run_id_col = F.lit(run_id).cast("long").alias("run_id")
    return df.select(*position_cols, run_id_col, *df.drop(*position_cols).columns)


def content_digest(*columns: str) -> Column:
    """Return a non-negative aggregate checksum of `columns`, one of which must be unique."""
    return F.shiftrightunsigned(F.bit_xor(F.xxhash64(*columns)), 1)
