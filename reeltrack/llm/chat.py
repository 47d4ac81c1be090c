"""Convert chat service event logs into training texts with loss masks.

An event has ``conv_id``, ``turn``, ``message_id``, ``sequence``, ``kind``, ``role`` and ``text``. It applies to the
message identified by its turn and message id:

- ``message`` creates it, ``edit`` replaces its text, and ``regenerate`` restarts it. All three overwrite the text with
  the event's text, which may be empty if deltas follow.
- ``delta`` appends a chunk of streamed text.
- ``delete`` removes it. Later deltas are ignored, but an event that overwrites the text restores it.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reeltrack.llm.arrays import rows_to_batches, iter_rows
from reeltrack.llm.corpus import sanitise_text

_UPSERT_EVENT_KINDS = ("message", "edit", "regenerate")
_PIECE_SCHEMA = "piece int, n_turns long, text string, loss_spans array<struct<start: long, end: long>>"
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_PIECE_CHARS = 2**22


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as the opening marker, role, divider, text, closing marker and a newline.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character of each marker.
    Every marker in the output is therefore a real delimiter, and removing the added backslashes restores the input.
    """

    opening: str = "<turn>"
    divider: str = "<text>"
    closing: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        first_chars = {marker[:1] for marker in self._markers}
        if any(
            len(marker) < 2 or "\\" in marker or first_chars & set(marker[1:])
            for marker in self._markers
        ):
            raise ValueError(
                "a marker needs two characters, no backslash, and no marker's first character later on"
            )

    @property
    def _markers(self) -> tuple[str, str, str]:
        return self.opening, self.divider, self.closing

    @cached_property
    def _turn(self) -> re.Pattern:
        return re.compile("(.*?)".join(map(re.escape, self._markers)), re.DOTALL)

    def escape(self, text: str) -> str:
        text = text.replace("\\", "\\\\")
        for marker in self._markers:
            text = text.replace(marker, f"{marker[0]}\\{marker[1:]}")
        return text

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def render(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the formatted turns and the code point spans covering the texts of the trained roles."""
        formatted, spans, offset = [], [], 0
        for role, text in turns:
            header = f"{self.opening}{self.escape(role)}{self.divider}"
            body = self.escape(text)
            if role in self.trained_roles:
                spans.append((offset + len(header), offset + len(header) + len(body)))
            formatted.append(f"{header}{body}{self.closing}\n")
            offset += len(formatted[-1])
        return "".join(formatted), spans

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse text produced by ``render`` back into (role, text) pairs."""
        return [
            (self.unescape(role), self.unescape(text))
            for role, text in self._turn.findall(formatted)
        ]


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 256,
) -> DataFrame:
    """Replay each conversation's events and render its final messages, ordered by turn and message id.

    The output has ``conv_id``, ``part``, ``piece``, ``n_turns``, ``text`` and ``loss_spans``. Most conversations fit in
    one row. Longer ones are distributed across tasks in parts of ``turns_per_part`` turns, and a part of over four
    million characters is split into pieces at turn boundaries. Concatenating by part and piece gives the full text.

    Events are deduplicated, and ties on sequence are broken by kind, role and text. A null turn, message id or
    sequence sorts last, and null conversation ids form one conversation. Null text is treated as empty, a null role
    keeps the current role (initially empty), and events of a null or unknown kind are skipped. Messages are never
    split, regardless of length. Other columns are ignored. A conversation with no final messages produces no rows.
    """
    part = F.coalesce(
        F.floor(F.col("turn") / turns_per_part), F.lit(2**63 - 1)
    ).alias("part")
    event_log = events.select(
        "conv_id",
        part,
        "turn",
        "message_id",
        "sequence",
        "kind",
        "role",
        sanitise_text(),
    )
    schema = StructType(
        [*event_log.schema.fields[:2], *StructType.fromDDL(_PIECE_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def render_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for (conv_id, part_id), part_events in groupby(
            iter_rows(batches, "text"), itemgetter("conv_id", "part")
        ):
            messages = (
                _replay_message_events(group)
                for _, group in groupby(part_events, itemgetter("turn", "message_id"))
            )
            for piece, turns in enumerate(_split_into_pieces(filter(None, messages))):
                text, spans = template.render(turns)
                yield dict(
                    conv_id=conv_id,
                    part=part_id,
                    piece=piece,
                    n_turns=len(turns),
                    text=text,
                    loss_spans=spans,
                )

    sorted_events = event_log.repartition("conv_id", "part").sortWithinPartitions(
        *map(F.asc_nulls_last, event_log.columns)
    )
    return sorted_events.mapInArrow(
        lambda batches: rows_to_batches(render_pieces(batches), arrow_schema, "text"),
        schema,
    )


def _replay_message_events(events: Iterable[dict]) -> tuple[str, str] | None:
    """Return a message's final role and text, or None if it is deleted or was never created."""
    role, texts, is_deleted = "", [], False
    for event, _ in groupby(events):
        if event["kind"] in _UPSERT_EVENT_KINDS:
            texts, is_deleted = [event["text"]], False
        elif event["kind"] == "delta":
            texts.append(event["text"])
        elif event["kind"] == "delete":
            is_deleted = True
        else:
            continue
        role = role if event["role"] is None else event["role"]
    return (role, "".join(texts)) if texts and not is_deleted else None


def _split_into_pieces(
    turns: Iterable[tuple[str, str]],
) -> Iterator[list[tuple[str, str]]]:
    piece, length = [], 0
    for role, text in turns:
        piece.append((role, text))
        length += len(role) + len(text) + 1
        if length >= _PIECE_CHARS:
            yield piece
            piece, length = [], 0
    if piece:
        yield piece


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of ``format_conversations`` into one audit row per conversation, to compare with the source.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_chars`` and ``loss_sha256``
    cover the unescaped text under the loss mask. Digests must be computed sequentially, so a conversation's pieces
    stream through a single task, which holds one piece in memory at a time.
    """
    schema = StructType(
        [formatted.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for conv_id, pieces in groupby(
            iter_rows(batches, "text"), itemgetter("conv_id")
        ):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            row = dict(conv_id=conv_id, n_turns=0, loss_chars=0, formatted_chars=0)
            for piece in pieces:
                row["formatted_chars"] += len(piece["text"])
                for role, text in template.parse(piece["text"]):
                    turns_hash.update(f"{role}\n{text}\n".encode())
                    row["n_turns"] += 1
                for span in piece["loss_spans"]:
                    text = template.unescape(piece["text"][span["start"] : span["end"]])
                    loss_hash.update(text.encode())
                    row["loss_chars"] += len(text)
            yield row | dict(
                turns_sha256=turns_hash.hexdigest(), loss_sha256=loss_hash.hexdigest()
            )

    sorted_pieces = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part", "piece"
    )
    return sorted_pieces.mapInArrow(
        lambda batches: rows_to_batches(
            compute_digests(batches), arrow_schema, "turns_sha256"
        ),
        schema,
    )
