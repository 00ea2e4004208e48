"""Identify stored rows by file position and apply positional deletes without shuffling the table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealmart.functions.columns import null_to_zero
from dealmart.operators.sizing import can_broadcast

ROW_POSITION = "_place"
ROW_POSITION_SCHEMA = f"{ROW_POSITION} struct<file bigint, row bigint>"

# Each bitmap has 16 64-bit words and covers a block (``_stretch``) of 1,024 consecutive rows in a file.
_WORDS_PER_BITMAP = 16
_BITMAP_KEYS = ["_file", "_stretch"]


def get_row_position() -> Column:
    """Return a row's position as a (file hash, row index) struct. Must be applied directly to a Parquet scan."""
    # A task uses the same file name in every month partition, so the hash includes the parent folder.
    file_hash = F.xxhash64(F.substring_index("_metadata.file_path", "/", -2))
    return F.struct(file_hash.alias("file"), F.col("_metadata.row_index").alias("row"))


def exclude_row_positions(df: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the rows whose ``ROW_POSITION`` is not in ``positions``.

    One late-arriving change can supersede millions of rows, too many to broadcast as a list. Bitmaps need just
    over one bit per row in the affected blocks, so they can be broadcast to avoid shuffling the table on every read.
    """
    row_index = F.col(ROW_POSITION)["row"]
    block_keys = dict(
        zip(_BITMAP_KEYS, (F.col(ROW_POSITION)["file"], F.shiftright(row_index, 10)))
    )
    word_index = F.shiftright(row_index, 6) % _WORDS_PER_BITMAP
    bit_mask = F.expr(f"shiftleft(1L, int({ROW_POSITION}.row % 64))")
    words_sql = ", ".join(
        f"bit_or(if(word = {i}, bit, 0L))" for i in range(_WORDS_PER_BITMAP)
    )
    position_bits = positions.withColumns(
        {**block_keys, "word": word_index, "bit": bit_mask}
    )
    bitmaps = position_bits.groupBy(*_BITMAP_KEYS).agg(
        F.expr(f"array({words_sql})").alias("_bitmap")
    )
    use_broadcast = can_broadcast(
        bitmaps.select(*_BITMAP_KEYS), extra_row_bytes=8 * _WORDS_PER_BITMAP
    )
    joined = df.withColumns(block_keys).join(
        F.broadcast(bitmaps) if use_broadcast else bitmaps, _BITMAP_KEYS, "left"
    )
    return joined.where(
        null_to_zero(F.col("_bitmap")[word_index.cast("int")]).bitwiseAND(bit_mask) == 0
    ).select(*df.columns)
