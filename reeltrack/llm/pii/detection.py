"""Train a PII tagger for a corpus, detect PII spans in its texts, and mask them."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from reeltrack.llm.arrays import slice_batches
from reeltrack.llm.corpus import bounded_sample, sanitise_text
from reeltrack.llm.pii.examples import generate_synthetic_examples
from reeltrack.llm.pii.patterns import KINDS, Span, find_pattern_spans
from reeltrack.llm.pii.tagger import Tagger

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "by_pattern": pa.bool_(),
        }
    )
)

# Minimum plausible length of an address, number or key. Purely alphabetic spans use the higher threshold.
_MIN_SPAN_LENGTH = 7
_MIN_ALPHA_SPAN_LENGTH = 20
_CONTEXT_CHARS = 400


def train_tagger(
    docs: DataFrame,
    labelled: DataFrame | None = None,
    max_rows: int = 2000,
    planted: int = 20_000,
    steps: int = 800,
    hidden: int = 12,
) -> Tagger:
    """Fit a tagger on ``planted`` synthetic examples with context words from ``docs``, plus any ``labelled`` texts.

    ``labelled`` has the columns ``text`` and ``spans`` (``kind``, ``start``, ``end``). At most ``max_rows`` rows are
    sampled by hash from each DataFrame. Context words come from the first 400 characters of each document. Words that
    contain a digit or an at sign are excluded, since they could be unlabelled PII.
    """
    prefixes = docs.select(F.left(sanitise_text(), F.lit(_CONTEXT_CHARS)).alias("text"))
    scrubbed = bounded_sample(prefixes, max_rows).select(
        F.regexp_replace("text", r"(?<!\S)[^\s0-9@]*+[0-9@]\S*", "")
    )
    examples = generate_synthetic_examples(
        [word for (text,) in scrubbed.collect() for word in text.split(" ") if word],
        planted,
    )
    if labelled is not None:
        for text, spans in bounded_sample(
            labelled.select(sanitise_text(), "spans"), max_rows
        ).collect():
            examples.append(
                (text, [Span(span.kind, span.start, span.end) for span in spans or []])
            )
    return Tagger.fit(examples, steps, hidden)


def find_personal_data(
    docs: DataFrame, tagger: Tagger, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and the PII ``spans`` in each ``text``, sorted by start and then by kind.

    Each span has a ``kind``, ``start`` and ``end`` offsets in code points, and a ``by_pattern`` flag. All pattern
    matches are kept, and matches of different kinds may overlap. The tagger scans the full text, and its spans are
    added only if they overlap no pattern match. No shuffle is required.

    Each input row yields one output row, including duplicates and rows with a null id. A null or empty text has no
    spans, and long texts are not truncated. Other columns are ignored, and empty input yields an empty DataFrame.
    """

    def detect_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            texts = batch["text"].to_pylist()
            spans = map(
                _merge_spans,
                texts,
                find_pattern_spans(batch["text"]),
                tagger.spans(texts),
            )
            yield batch.drop_columns("text").append_column(
                "spans", pa.array(spans, _SPANS_TYPE)
            )

    texts = docs.select(F.struct(*keep).alias("kept"), sanitise_text())
    schema = StructType([texts.schema["kept"]]).add(
        "spans", from_arrow_type(_SPANS_TYPE)
    )
    return texts.mapInArrow(detect_spans, schema).select("kept.*", "spans")


def _is_plausible(value: str) -> bool:
    return (
        len(value) >= (_MIN_ALPHA_SPAN_LENGTH if value.isalpha() else _MIN_SPAN_LENGTH)
        and len(set(value)) > 2
    )


def _merge_spans(text: str, certain: list[Span], tagged: list[Span]) -> list[tuple]:
    covered = {offset for span in certain for offset in range(span.start, span.end)}
    candidates = (span for span in tagged if _is_plausible(text[span.start : span.end]))
    non_overlapping = [
        span for span in candidates if covered.isdisjoint(range(span.start, span.end))
    ]
    spans = [(*span, True) for span in certain] + [
        (*span, False) for span in non_overlapping
    ]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with its kind in brackets. Overlapping spans share one placeholder."""

    @F.udf("string", useArrow=True)
    def mask(text: str | None, spans: list) -> str | None:
        segments, position = [], 0
        for span in spans or []:
            if span["start"] >= position:
                segments += [text[position : span["start"]], f"[{span['kind']}]"]
            position = max(position, span["end"])
        return text and "".join(segments) + text[position:]

    return mask(text, spans)
