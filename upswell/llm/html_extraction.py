"""Extract the main text of web pages using a conditional random field (CRF) over leaf blocks."""

from functools import partial
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upswell.llm.batches import Batches, map_batches, make_text_udf
from upswell.llm.columns import or_empty, utf8
from upswell.llm.crf import Chain, ChainModel, train
from upswell.llm.html_blocks import parse_blocks
from upswell.llm.html_features import NUM_EDGE_TYPES, extract_page_features

_SEQUENCE_SCHEMA = (
    "draw long, features array<string>, edges array<int>, labels array<int>"
)
_SEQUENCE_ARROW_SCHEMA = pa.schema(
    {"draw": pa.int64(), "features": pa.list_(pa.string())}
    | dict.fromkeys(("edges", "labels"), pa.list_(pa.int32()))
)


def fit_extractor(
    labelled_df: DataFrame, max_pages: int = 2000, max_blocks: int = 400
) -> ChainModel:
    """Train an extraction model on pages with ``html`` and the expected ``main_text`` (one block per line).

    See ``generate_example_pages`` for example input. Training uses a hash-based sample of up to ``max_pages`` pages,
    each with at most ``max_blocks`` blocks. A model trained on an empty sample extracts no text.
    """
    pages_df = labelled_df.select(
        F.xxhash64("html", "main_text").alias("draw"),
        utf8("html"),
        or_empty("main_text"),
    )
    sample_df = (
        map_batches(pages_df, partial(_chains, max_blocks=max_blocks), _SEQUENCE_SCHEMA)
        .orderBy("draw")
        .limit(max_pages)
    )
    sequences = [
        Chain([*map(str.split, row.features)], row.edges, row.labels)
        for row in sample_df.collect()
    ]
    return train(sequences, NUM_EDGE_TYPES)


def extract_main_text(pages_df: DataFrame, model: ChainModel) -> DataFrame:
    """Add a ``text`` column with the ``html`` blocks classified as main content, one per line in document order.

    The full page is parsed: character references are decoded, whitespace is collapsed and ``<br>`` ends a block. Null
    pages, empty pages and pages without an article yield an empty string. Rows are processed independently, without a
    shuffle.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                main_text(html.decode(errors="replace"), model)
                for html in batch.to_pylist()
            ],
            pa.string(),
        )

    return pages_df.withColumn(
        "text",
        make_text_udf(pages_df.sparkSession, extract_batch, "string")(utf8("html")),
    )


def main_text(html: str, model: ChainModel) -> str:
    """Extract the main text from a single HTML page."""
    blocks, elements = parse_blocks(html)
    return "\n".join(
        block.text
        for block in compress(
            blocks, model.viterbi(*extract_page_features(blocks, elements))
        )
    )


def _chains(batches: Batches, max_blocks: int) -> Batches:
    for batch in batches:
        sequences = []
        for sample_hash, html, expected_text in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            blocks, elements = parse_blocks(html.decode(errors="replace"))
            if 0 < len(blocks) <= max_blocks:
                expected_lines = {
                    " ".join(line.split()) for line in expected_text.split("\n")
                }
                features, edges = extract_page_features(blocks, elements)
                labels = [int(block.text in expected_lines) for block in blocks]
                sequences.append(
                    {
                        "draw": sample_hash,
                        "features": [*map(" ".join, features)],
                        "edges": edges,
                        "labels": labels,
                    }
                )
        yield pa.RecordBatch.from_pylist(sequences, _SEQUENCE_ARROW_SCHEMA)
