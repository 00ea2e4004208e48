"""Cubes with exact distinct counts that avoid shuffling or buffering each id once per grouping set."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import accumulate, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_distinct_count_cube(
    df: DataFrame, dimension_bits: Mapping[str, int], **id_cols: str
) -> DataFrame:
    """Compute the row count (``rows``) and distinct non-null counts of ``id_cols`` for every cube cell.

    ``dimension_bits`` maps non-null integer columns to their bit widths, including the sign bit. Rolled-up
    dimensions are null in the output. ``id_cols`` maps output count names to integer columns.

    Each cell's grouping key is bit-packed into one bigint. Each id is aggregated to its set of finest-grain
    cells, its rollup cells are derived with bitmasks, and the results are counted per cell.
    """
    # Each bit field has an extra low bit that is set unless the dimension is rolled up.
    widths = {name: bits + 1 for name, bits in dimension_bits.items()}
    if sum(widths.values()) > 63:
        raise ValueError("the dimensions do not fit into one number")
    offsets = dict(zip(widths, accumulate(widths.values(), initial=0)))
    masks = {name: (2**width - 1) << offsets[name] for name, width in widths.items()}
    grouping_set_masks = [
        sum(subset)
        for size in range(len(masks) + 1)
        for subset in combinations(masks.values(), size)
    ]

    def pack_dimension(name: str) -> Column:
        return F.shiftleft(
            F.col(name).cast("bigint") * 2 + 1, offsets[name]
        ).bitwiseAND(masks[name])

    def unpack_dimension(name: str) -> Column:
        bit_field = F.shiftright(
            F.shiftleft("cell", 64 - offsets[name] - widths[name]), 64 - widths[name]
        )
        return (
            F.when(bit_field != 0, F.shiftright(bit_field, 1))
            .cast(df.schema[name].dataType)
            .alias(name)
        )

    def roll_up_cells(mask: int) -> Column:
        return F.array_distinct(
            F.transform("cells", lambda cell: cell.bitwiseAND(mask))
        )

    # Treat the finest-grain cell as an extra id (kind 0) to compute row counts in the same pass.
    exploded_ids = F.posexplode(F.array("cell", *id_cols.values())).alias("kind", "id")
    cells_by_id = (
        df.withColumn(
            "cell",
            reduce(
                lambda left, right: left.bitwiseOR(right),
                map(pack_dimension, dimension_bits),
            ),
        )
        .select("cell", exploded_ids)
        .where(F.isnotnull("id"))
        .groupBy("kind", "id")
        .agg(
            F.collect_set("cell").alias("cells"),
            F.count_if(F.col("kind") == 0).alias("rows"),
        )
    )
    distinct_counts = [
        F.count_if(F.col("kind") == kind).alias(name)
        for kind, name in enumerate(id_cols, 1)
    ]
    exploded_cells = cells_by_id.select(
        "kind",
        "rows",
        F.explode(F.concat(*map(roll_up_cells, grouping_set_masks))).alias("cell"),
    )
    cell_counts = exploded_cells.groupBy("cell").agg(
        F.sum("rows").alias("rows"), *distinct_counts
    )
    return cell_counts.select(*map(unpack_dimension, dimension_bits), "rows", *id_cols)
