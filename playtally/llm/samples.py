"""Deterministic, size-limited sampling for model training."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod


def sample_by_hash(
    df: DataFrame, row_hash: Column, total_rows: int, max_rows: int
) -> pa.Table:
    """Collect up to `max_rows` of the `total_rows` rows in `df`, selected and ordered by `row_hash`."""
    # Pre-filter so that tasks don't each send a full sample. The filter can only come up empty if hashes are duplicated.
    for candidates in (
        df.filter(pmod(row_hash, lit(max(total_rows, 1))) < 2 * max_rows),
        df,
    ):
        if len(
            sample := candidates.orderBy(row_hash, *df.columns)
            .limit(max_rows)
            .toArrow()
        ):
            break
    return sample
