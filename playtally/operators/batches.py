"""Split a stored feed into batches to simulate incremental arrival."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    lit,
    percentile_approx,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from playtally.functions.columns import ColumnLike, as_column


def batch_number(df: DataFrame, arrival: ColumnLike, num_batches: int = 3) -> Column:
    """Return each row's zero-based batch index, using quantiles of `arrival` to form similarly sized batches.

    `arrival` must be numeric and non-null. If ties would leave a batch empty, they are broken by a hash of the row.
    """
    arrival = as_column(arrival)
    (quantiles,) = df.agg(
        percentile_approx(
            arrival, [batch / num_batches for batch in range(1, num_batches + 1)], 100
        )
    ).first()
    bounds = quantiles[:-1] if quantiles else []
    exceeds_bound = [arrival > bound for bound in bounds]
    if len(set(quantiles or ())) <= len(bounds):
        fractions = (
            struct(
                avg((arrival < bound).cast("int")), avg((arrival == bound).cast("int"))
            )
            for bound in bounds
        )
        tiebreaker = shiftrightunsigned(xxhash64(*df.columns), 11) / 2**53
        for i, (frac_below, frac_tied) in enumerate(
            df.agg(*fractions).first() if bounds else ()
        ):
            exceeds_bound[i] |= (arrival == bounds[i]) & (
                frac_below + tiebreaker * frac_tied > (i + 1) / num_batches
            )
    return sum((condition.cast("int") for condition in exceeds_bound), lit(0))


def split_by_arrival(
    df: DataFrame, arrival: ColumnLike, num_batches: int = 3
) -> list[DataFrame]:
    """Split all rows into `num_batches` similarly sized batches in arrival order."""
    batch_index = batch_number(df, arrival, num_batches)
    return [df.filter(batch_index == batch) for batch in range(num_batches)]
