"""Train the main text extractor on labelled pages and apply it to a table of pages."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from reeltrack.llm.arrays import slice_batches
from reeltrack.llm.corpus import bounded_sample, sanitise_text
from reeltrack.llm.html.dom import Forest
from reeltrack.llm.html.layouts import generate_labelled_layouts
from reeltrack.llm.html.tree_crf import TreeCrf


def train_extractor(
    labelled_pages: DataFrame | None = None, max_pages: int = 2000, layouts: int = 1500
) -> TreeCrf:
    """Fit the model on ``layouts`` synthetic pages plus up to ``max_pages`` labelled pages, sampled by hash.

    In the ``html`` of a labelled page, the article has the attribute ``data-label="content"``. Elements to exclude,
    whether inside or outside the article, have ``data-label="boilerplate"``.
    """
    pages = generate_labelled_layouts(layouts)
    if labelled_pages is not None:
        pages += [
            row.html
            for row in bounded_sample(
                labelled_pages.select(sanitise_text("html")), max_pages
            ).collect()
        ]
    if not pages:
        raise ValueError("there are no labelled pages to learn from")
    return TreeCrf.fit(Forest(pages))


def extract_main_text(
    pages: DataFrame, model: TreeCrf, min_marginal: float = 0.5
) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text`` and ``confidence`` (mean marginal of its characters).

    Text is kept, in document order, if its marginal probability of being content exceeds ``min_marginal``. Character
    references are decoded, and whitespace within and between blocks is collapsed to one space. No rows are shuffled.

    Each input row produces one output row, even if it is a duplicate or its id or URL is null. A page that is null,
    empty or has no content gets empty text and a null confidence. Malformed markup is repaired, and pages of any
    length or depth are parsed in full. Other columns are ignored, and empty input produces empty output.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            texts, confidence = extract_text_batch(
                batch["html"].to_pylist(), model, min_marginal
            )
            new_columns = [
                pa.array(texts, pa.string()),
                pa.array(confidence, from_pandas=True),
            ]
            yield pa.record_batch(
                [*batch.columns[:-1], *new_columns],
                ["page_id", "url", "text", "confidence"],
            )

    sanitised_pages = pages.select("page_id", "url", sanitise_text("html"))
    schema = (
        StructType(sanitised_pages.schema.fields[:-1])
        .add("text", "string")
        .add("confidence", "double")
    )
    return sanitised_pages.mapInArrow(extract, schema)


def extract_text_batch(
    pages: list[str], model: TreeCrf, min_marginal: float = 0.5
) -> tuple[list[str], np.ndarray]:
    """Return the main text and confidence for each page in a small batch."""
    forest = Forest(pages)
    marginals = model.content_marginals(forest)
    lengths = np.array([len(text) for text in forest.text]) * (marginals > min_marginal)
    texts_by_page = [[] for _ in pages]
    for node in np.flatnonzero(lengths):
        texts_by_page[forest.page[node]].append(forest.text[node])
    content_chars = np.add.reduceat(lengths, forest.roots)
    confidence = np.add.reduceat(lengths * marginals, forest.roots) / np.where(
        content_chars, content_chars, np.nan
    )
    return [" ".join("".join(texts).split()) for texts in texts_by_page], confidence
