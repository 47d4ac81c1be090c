"""Train the network on labelled spans, and tag texts of any length using overlapping windows."""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from reeltrack.llm.adam import Adam
from reeltrack.llm.arrays import sizes_to_offsets, concat_ranges
from reeltrack.llm.pii.network import OUTSIDE, Network
from reeltrack.llm.pii.patterns import KINDS, Span

# Each ASCII character has its own symbol. The rest are mapped by Unicode category; unlisted categories share one symbol.
_SYMBOL_OF_CATEGORY = {
    "Ll": 128,
    "Lo": 128,
    "Lm": 128,
    "Mn": 128,
    "Mc": 128,
    "Lu": 129,
    "Lt": 129,
    "Zs": ord(" "),
}
_OTHER_SYMBOL = 130
_CATEGORIES = (unicodedata.category(chr(code)) for code in range(128, 2**16))
_SYMBOLS = np.array(
    [
        *range(128),
        *(_SYMBOL_OF_CATEGORY.get(category, _OTHER_SYMBOL) for category in _CATEGORIES),
    ],
    np.uint8,
)

# Padding character added before and after each text.
_PADDING = "\n"
_INFERENCE_BATCH_SIZE = 768
_TRAINING_WINDOW_SIZE = 80
_TRAINING_BATCH_SIZE = 48


def _encode_symbols(text: str) -> np.ndarray:
    return _SYMBOLS.take(np.frombuffer(text.encode("utf-32-le"), np.int32), mode="clip")


@dataclass(frozen=True)
class Tagger:
    """Tags texts in sliding windows of ``window`` characters that overlap by ``overlap`` characters."""

    network: Network
    window: int = 512
    overlap: int = 64

    @classmethod
    def fit(
        cls,
        examples: Sequence[tuple[str, Sequence[Span]]],
        steps: int,
        hidden: int,
        seed: int = 0,
    ) -> "Tagger":
        """Train on fully annotated texts, using gradient descent on random windows that start at a word boundary."""
        symbols = _encode_symbols(
            _PADDING.join(text for text, _ in examples)
            + _PADDING * _TRAINING_WINDOW_SIZE
        )
        tags = np.full(len(symbols), OUTSIDE, np.uint8)
        for offset, (_, spans) in zip(
            sizes_to_offsets([len(text) + 1 for text, _ in examples]), examples
        ):
            for kind, start, end in spans:
                tags[offset + start : offset + end] = KINDS.index(kind) + 1
        starts = np.append(
            0,
            np.flatnonzero(
                ((symbols <= ord(" ")) & (tags == OUTSIDE))[:-_TRAINING_WINDOW_SIZE]
            ),
        )

        rng = np.random.default_rng(seed)
        network = Network.initial(
            _OTHER_SYMBOL + 1, len(KINDS) + 1, inputs=8, hidden=hidden, chance=rng
        )
        optimiser = Adam(network.parameters, rate=0.04, steps=steps)
        for _ in range(steps):
            indices = np.arange(_TRAINING_WINDOW_SIZE)[:, None] + rng.choice(
                starts, _TRAINING_BATCH_SIZE
            )
            # Mask spans truncated by the window, since they can look like ordinary words.
            is_truncated = np.logical_and.accumulate(tags[indices][::-1] != OUTSIDE)[
                ::-1
            ]
            batch = np.where(is_truncated, ord(_PADDING), symbols[indices]), np.where(
                is_truncated, OUTSIDE, tags[indices]
            )
            _, gradients = network.gradients(*batch)
            # Normalise to unit norm to guard against gradients exploding along the window.
            grad_norm = (
                np.sqrt(sum((gradient**2).sum() for gradient in gradients)) + 1e-8
            )
            optimiser.descend([gradient / grad_norm for gradient in gradients])
        return cls(network)

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Predict the spans of each text, independently of the other texts in the batch."""
        stride = self.window - self.overlap
        lengths = np.array([len(text) for text in texts], np.int64)
        n_windows = np.maximum(1, -((self.overlap - lengths - 2) // stride))
        padded_sizes = n_windows * stride + self.overlap
        symbols = _encode_symbols(
            "".join(
                (_PADDING + text).ljust(size, _PADDING)
                for text, size in zip(texts, padded_sizes)
            )
        )
        offsets = sizes_to_offsets(padded_sizes)
        starts = np.repeat(offsets[:-1], n_windows) + stride * concat_ranges(
            np.zeros_like(n_windows), n_windows
        )

        windows = sliding_window_view(symbols, self.window)
        batches = np.array_split(starts, -(-len(starts) // _INFERENCE_BATCH_SIZE))
        decoded = np.concatenate(
            [
                self.network.decode(windows[batch].T.astype(np.intp, "C")).T
                for batch in batches
            ]
        )
        tags = self._reconcile(decoded, starts, len(symbols))

        spans = [[] for _ in texts]
        boundaries = np.union1d(np.flatnonzero(tags[1:] != tags[:-1]) + 1, offsets)
        is_span = tags[boundaries[:-1]] != OUTSIDE
        for start, end in zip(boundaries[:-1][is_span], boundaries[1:][is_span]):
            row = np.searchsorted(offsets, start, "right") - 1
            span_start, span_end = np.clip(
                [start, end] - offsets[row] - 1, 0, lengths[row]
            ).tolist()
            if span_start < span_end:
                spans[row].append(Span(KINDS[tags[start] - 1], span_start, span_end))
        return spans

    def _reconcile(
        self, decoded: np.ndarray, starts: np.ndarray, size: int
    ) -> np.ndarray:
        """Merge the per-window predictions into a single tag sequence.

        Adjacent windows are spliced where they agree, as close as possible to the middle of their overlap, where both
        have the most context. This keeps cross-window spans intact and drops partial spans at window edges.
        """
        begins = np.zeros(len(starts), int)
        ends = np.full(len(starts), self.window)
        is_tagged = decoded.any(axis=1)
        overlap_idx = np.flatnonzero(
            (np.diff(starts) < self.window) & (is_tagged[:-1] | is_tagged[1:])
        )
        is_mismatch = (
            decoded[overlap_idx, -self.overlap :]
            != decoded[overlap_idx + 1, : self.overlap]
        )
        splice_points = (
            abs(np.arange(self.overlap) - self.overlap // 2)
            + self.overlap * is_mismatch
        ).argmin(axis=1)
        ends[overlap_idx], begins[overlap_idx + 1] = (
            self.window - self.overlap + splice_points,
            splice_points,
        )
        tags = np.full(size, OUTSIDE, np.uint8)
        for row in np.flatnonzero(is_tagged):
            tags[starts[row] + begins[row] : starts[row] + ends[row]] = decoded[
                row, begins[row] : ends[row]
            ]
        return tags
