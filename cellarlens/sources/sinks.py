"""Table sinks: validated full-refresh writes."""

from __future__ import annotations

from pyspark.sql import DataFrame


class EmptyResultError(RuntimeError):
    """Raised instead of overwriting a table with an empty result."""


def overwrite_table(df: DataFrame, path: str, name: str | None = None) -> int:
    """Replace the Parquet table at ``path`` with ``df`` and return its row count.

    The result is checked first: an empty result raises and leaves the previous
    contents in place. The overwrite itself is a plain Spark job, so a rerun
    after a failure writes the same rows again (idempotent refresh); it is not
    atomic for readers that look at the folder while it is being written.
    """
    from ..session import materialize
    label = name or path
    if not label or not str(label).strip():
        raise ValueError("table name must not be blank")
    df = materialize(df)  # computed once; the check and the write both read the stored rows
    if df.isEmpty():
        raise EmptyResultError(f"refusing to overwrite {label} with an empty result")
    df.write.mode("overwrite").parquet(path)
    rows = df.sparkSession.read.parquet(path).count()
    if rows == 0:
        raise EmptyResultError(f"{label} is empty after the write")
    return rows
