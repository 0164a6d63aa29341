"""Identify a stored row by its file position across scans, even when its keys are duplicated or null."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, broadcast, count, expr

ROW_POSITION_COLUMNS = ("_file", "_row")

_BLOCK = "shiftright(_row, 6)"
_BIT = "shiftleft(1L, int(_row & 63))"


def with_row_positions(df: DataFrame) -> DataFrame:
    """Add each row's file path and row index within that file to a Parquet scan."""
    metadata = df.metadataColumn("_metadata")
    return df.withColumns(
        dict(zip(ROW_POSITION_COLUMNS, (metadata["file_path"], metadata["row_index"])))
    )


def try_with_row_positions(df: DataFrame) -> DataFrame | None:
    """Apply ``with_row_positions`` to any DataFrame, returning None if positions are unavailable or not unique."""
    try:
        indexed_df = with_row_positions(df)
    except AnalysisException:
        return None
    counts = count_row_positions(indexed_df).first()
    return indexed_df if counts.places == counts.rows else None


def build_position_bitmaps(indexed_df: DataFrame, *by: Column | str) -> DataFrame:
    """Return the row count (``rows``) and a bitmap of row positions per group, file and 64-row block."""
    return indexed_df.groupBy(*by, "_file", expr(_BLOCK).alias("_block")).agg(
        count("*").alias("rows"), bit_or(expr(_BIT)).alias("_mask")
    )


def count_row_positions(indexed_df: DataFrame, *by: str) -> DataFrame:
    """Count the rows (``rows``) and distinct row positions (``places``) in each group."""
    bitmaps = build_position_bitmaps(indexed_df, *by)
    return bitmaps.groupBy(*by).agg(
        F.sum("rows").alias("rows"), F.sum(bit_count("_mask")).alias("places")
    )


def exclude_row_positions(df: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Drop the rows of a Parquet scan that are marked in bitmaps from ``build_position_bitmaps``.

    The bitmaps are broadcast to avoid shuffling the scanned rows.
    """
    blocks = with_row_positions(df).withColumn("_block", expr(_BLOCK))
    joined = blocks.join(
        broadcast(bitmaps.select("_file", "_block", "_mask")),
        ["_file", "_block"],
        "left",
    )
    return joined.filter(f"(coalesce(_mask, 0L) & {_BIT}) = 0").drop(
        *ROW_POSITION_COLUMNS, "_block", "_mask"
    )
