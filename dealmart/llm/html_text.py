"""Extract the main text of web pages by classifying each block with a decision tree. No shuffle is required.

As in Kohlschütter et al., "Boilerplate Detection using Shallow Text Features" (2010), the features are the word
count and link density of a block and its two neighbours. Hints from the markup are also used when available.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable, Iterator, Mapping, Sequence
from importlib.resources import files
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dealmart.llm.batches import (
    lengths_to_bounds,
    limit_arrow_batch_size,
    sequence_indices,
    split_batches,
    split,
)
from dealmart.llm.decision_tree import Split, fit_tree, predict
from dealmart.llm.html_blocks import Block, flatten
from dealmart.llm.rows import readable

_HEADINGS = frozenset(f"h{level}" for level in range(1, 7))


def extract_main_text(pages: DataFrame, tree: Split | bool | None = None) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and its ``n_chars`` for each ``(page_id, url, html)`` row.

    Blocks that ``tree`` classifies as content are joined with newlines, in document order. The default tree is
    trained on the labelled blocks bundled with this package. Pages are never truncated, and malformed markup is
    tolerated. Null or empty html yields an empty text. Rows are processed independently, regardless of id, and
    other columns are ignored.
    """
    limit_arrow_batch_size(pages.sparkSession)
    tree = default_tree() if tree is None else tree

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "html"):
            blocks = [flatten(html) for html in batch["html"].to_pylist()]
            predictions = split(
                predict(tree, block_features(blocks)),
                lengths_to_bounds(list(map(len, blocks))),
            )
            texts = [
                "\n".join(block.text for block in compress(*page))
                for page in zip(blocks, predictions)
            ]
            yield batch.drop_columns("html").append_column(
                "text", pa.array(texts, batch["html"].type)
            )

    input_df = pages.select("page_id", "url", readable("html"))
    extracted = input_df.mapInArrow(
        extract_partition, input_df.withColumnRenamed("html", "text").schema
    )
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def page_blocks(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per block. Add a boolean ``is_content`` label to use the result in ``train_tree``."""
    schema = StructType.fromDDL(
        "page_id bigint, block_no int, text string, tag string, zone string, words int, linked_words int"
    )
    row_type = pa.struct(to_arrow_schema(schema))

    def explode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "html"):
            blocks = zip(
                batch["page_id"].to_pylist(), map(flatten, batch["html"].to_pylist())
            )
            rows = [
                (page_id, block_no, *block)
                for page_id, page in blocks
                for block_no, block in enumerate(page)
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return pages.select(F.col("page_id").cast("bigint"), readable("html")).mapInArrow(
        explode_blocks, schema
    )


def train_tree(
    labelled: DataFrame, max_blocks: int = 100_000, depth: int = 8, min_leaf: int = 2
) -> Split | bool:
    """Fit a tree to ``page_blocks`` rows labelled with ``is_content``. Null-labelled blocks only serve as neighbours.

    Samples at most ``max_blocks`` rows, page by page, ordered by a hash of the page id.
    """
    sample = labelled.orderBy(F.xxhash64("page_id"), "page_id", "block_no").limit(
        max_blocks
    )
    return _fit(
        sample.select("page_id", *Block._fields[1:], "is_content").collect(),
        depth,
        min_leaf,
    )


def default_tree() -> Split | bool:
    """Fit a tree to the bundled ``labelled_blocks.csv``, which holds synthetic pages covering common layouts."""
    with files(__package__).joinpath("labelled_blocks.csv").open(
        encoding="utf-8"
    ) as csv_file:
        return _fit(list(csv.DictReader(csv_file)), depth=8, min_leaf=2)


def block_features(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    """Build one feature row per block. Page edges are padded with a menu-like neighbour: link density 1, no words.

    The first column is the zone score: -2 for boilerplate, -1 outside a marked article, 0 on a page without one,
    and 1 inside it. Next are the link density and word count of the current, previous and next blocks, followed
    by heading and paragraph flags.
    """
    blocks = [block for page in pages for block in page]
    page_idx = sequence_indices(lengths_to_bounds(list(map(len, pages))))
    zone_score = np.array(
        [{"furniture": -2, "article": 1}.get(block.zone, 0) for block in blocks]
    )
    zone_score[(zone_score == 0) & np.isin(page_idx, page_idx[zone_score == 1])] = -1
    current = np.array(
        [(block.linked_words / max(1, block.words), block.words) for block in blocks]
    ).reshape(-1, 2)
    preceding = np.roll(current, 1, axis=0)
    following = np.roll(current, -1, axis=0)
    preceding[np.diff(page_idx, prepend=-1) != 0] = following[
        np.diff(page_idx, append=-1) != 0
    ] = (1, 0)
    tag_flags = [
        [block.tag in _HEADINGS for block in blocks],
        [block.tag == "p" for block in blocks],
    ]
    return np.column_stack([zone_score, current, preceding, following, *tag_flags])


def _fit(rows: Sequence[Mapping], depth: int, min_leaf: int) -> Split | bool:
    def to_blocks(page: Iterable[Mapping]) -> list[Block]:
        return [
            Block(
                "",
                row["tag"],
                row["zone"],
                int(row["words"] or 0),
                int(row["linked_words"] or 0),
            )
            for row in page
        ]

    features = block_features(
        [to_blocks(page) for _, page in groupby(rows, lambda row: row["page_id"])]
    )
    labelled_indices = [
        i for i, row in enumerate(rows) if row["is_content"] is not None
    ]
    labels = np.array([int(rows[i]["is_content"]) for i in labelled_indices], np.int64)
    return fit_tree(features[labelled_indices], labels, depth, min_leaf)
