"""Join helpers with an explicit, checked size bound for broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatline.session import stage

# Dimension tables (file listings, per-record statistics) are broadcast only
# when both their row count and their estimated size stay under these bounds;
# beyond them the join shuffles and adaptive execution decides at run time.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Assumed width of a value of variable size (strings, binaries, arrays).
_VARIABLE_WIDTH = 48


def estimated_row_bytes(schema: T.StructType) -> int:
    """A rough in-memory width of one row: fixed widths, plus a budget per variable-size value."""
    width = 16
    for field in schema.fields:
        t = field.dataType
        if isinstance(t, (T.BooleanType, T.ByteType)):
            width += 1
        elif isinstance(t, (T.ShortType, T.IntegerType, T.FloatType, T.DateType)):
            width += 4
        elif isinstance(t, (T.LongType, T.DoubleType, T.TimestampType, T.TimestampNTZType, T.DecimalType)):
            width += 8
        elif isinstance(t, T.StructType):
            width += estimated_row_bytes(t)
        else:
            width += _VARIABLE_WIDTH
    return width


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                       max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its row count and estimated size are within bounds.

    The check runs a count over ``df`` only (the small side) and stops reading
    as soon as the bound is exceeded.
    """
    bound = min(max_rows, max(0, max_bytes // estimated_row_bytes(df.schema)))
    n = df.limit(bound + 1).count()
    return F.broadcast(df) if n <= bound else df


def small_side(df: DataFrame, name: str) -> DataFrame:
    """A per-key summary (one row per record, band or file), written once and size-checked.

    Summaries come out of a full pass over a large table; writing them first
    means the size check and the join read the small written copy instead of
    repeating that pass, and a broadcast join keeps a key that holds a large
    share of the rows from landing in one task.
    """
    return broadcast_if_small(stage(df, name))
