"""Beat windows: bounds checks and the range join of annotations to samples.

A beat is the window ``[pos - w, pos + w)`` of a recording's series around a
classified annotation at ``pos``.  Windows may overlap, so the same sample can
serve several beats.

The range join is written as an equi-join: the series comes in blocks, each
extended by the values that a window beginning in it can reach.  An annotation
joins the one block on ``(record, block)`` in which its window begins and slices
the window out, so the longest recording spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatline.functions.joins import broadcast_if_small, small_side
from beatline.functions.parsing import integer_text_value
from beatline.operators.series import BLOCK, as_blocks, denoised_length, with_following
from beatline.sources.files import signal_files

DEFAULT_HALF_WINDOW = 140


def record_lengths(files: DataFrame, samples: DataFrame) -> DataFrame:
    """Per signal record: ``n``, the denoised length ``m`` and ``flat``.

    ``n`` is one more than the largest sample number over data lines;
    ``flat`` is true when every valid amplitude is equal or none is valid.
    A partially aggregated scan: no sample row is shuffled.
    """
    sig = broadcast_if_small(signal_files(files))
    amp = integer_text_value(F.col("lead_1"))
    return (samples.filter(F.col("line_no") >= 2)
            .select("file_id", "sample_no", amp.alias("amp"))
            .join(sig.select("file_id", "record_name"), "file_id")
            .groupBy("record_name")
            .agg((F.max("sample_no") + 1).alias("n"), F.min("amp").alias("_lo"), F.max("amp").alias("_hi"))
            .select("record_name", "n", denoised_length(F.col("n")).alias("m"),
                    F.coalesce(F.col("_lo") == F.col("_hi"), F.lit(True)).alias("flat")))


def within_bounds(pos: Column, length: Column, w: int) -> Column:
    """``w <= pos < length - w``: the window fits (``pos = length - w`` is rejected)."""
    return (pos >= w) & (pos < length - w)


def filter_bounds(annotations: DataFrame, lengths: DataFrame, w: int = DEFAULT_HALF_WINDOW,
                  length_col: str = "m") -> DataFrame:
    """Annotations whose window fits inside their record's series.

    ``lengths`` is one row per record (see :func:`record_lengths`); records
    without a row drop their annotations.
    """
    bounds = small_side(lengths.select("record_name", F.col(length_col).alias("_len"), "flat"), "record_bounds")
    return (annotations.join(bounds, "record_name")
            .filter(within_bounds(F.col("pos"), F.col("_len"), w))
            .drop("_len"))


def cut_windows(series: DataFrame, annotations: DataFrame, w: int = DEFAULT_HALF_WINDOW,
                value_col: str = "value", out_col: str = "features") -> DataFrame:
    """Attach the window ``series[pos - w .. pos + w - 1]`` to every annotation.

    ``series`` must be complete (every index present); ``annotations`` must be
    already bounds-checked.  Returns the annotation columns plus ``out_col``.
    """
    return slice_windows(with_following(as_blocks(series, value_col), value_col, 2 * w - 1), annotations, w, value_col, out_col)


def slice_windows(blocks: DataFrame, annotations: DataFrame, w: int = DEFAULT_HALF_WINDOW,
                  value_col: str = "value", out_col: str = "features") -> DataFrame:
    """:func:`cut_windows` from blocks that also hold the ``2 * w - 1`` values that follow them."""
    start = F.col("pos") - w
    ann = (annotations.withColumn("block", F.floor(start / BLOCK).cast("long"))
           .withColumn("_offset", (start - F.col("block") * BLOCK).cast("int")))
    values = blocks.select("record_name", "block", F.col(value_col).alias("_values"))
    return (ann.join(values, ["record_name", "block"])
            .select(*annotations.columns, F.slice("_values", F.col("_offset") + 1, 2 * w).alias(out_col)))


def first_annotation(annotations: DataFrame) -> DataFrame:
    """The annotation with the smallest ``pos`` per record, ties to the smallest ``line_no``."""
    cols = [c for c in annotations.columns if c != "record_name"]
    best = F.min_by(F.struct(*cols), F.struct("pos", "line_no"))
    return annotations.groupBy("record_name").agg(best.alias("_b")).select("record_name", "_b.*")
