"""Find passages of indexed items in a batch of texts, within a maximum edit distance.

By the q-gram lemma, a passage of m characters and a match with k edits share at least
m - q + 1 - kq q-grams, on at most k + 1 adjacent diagonals. Shared q-grams are therefore counted
in overlapping bands of diagonals, and only bands that reach this bound are aligned. Based on
Rasmussen, Stoye and Myers, "Efficient q-gram filters for finding all epsilon-matches" (2006).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from vulnspark.llm.batches import to_code_points, expand_ranges, hash_ngrams

_GAP, _SPACE = 0, ord(" ")
# Limits on the characters, q-gram hits and bands held in memory; larger inputs are batched.
_SYMBOLS_AT_ONCE = 2**19
_HITS_AT_ONCE = 2**19
_BANDS_AT_ONCE = 2**14


@dataclass(frozen=True)
class MatchTolerance:
    """Thresholds for approximate passage matching.

    Each item is split into passages of ``passage_chars`` characters, one every ``stride``
    characters; a shorter item is a single passage. Items shorter than ``min_chars`` are skipped
    because they would match by chance. A passage allows ``error_rate`` edits per character, rounded
    down. ``q`` only tunes the q-gram filter.
    """

    passage_chars: int = 64
    stride: int = 16
    error_rate: float = 0.08
    min_chars: int = 32
    q: int = 9

    def __post_init__(self) -> None:
        lengths = np.arange(self.min_chars, self.passage_chars + 1)
        if not (
            len(lengths) and self.stride > 0 and self.q > 0 and self.error_rate >= 0
        ):
            raise ValueError(
                "the sizes must be positive, and min_chars at most passage_chars"
            )
        if self.shared_grams(lengths).min() < 1:
            raise ValueError("a match could share no q-gram: lower q or the error rate")

    def edits(self, length: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance allowed for a passage of the given length."""
        return np.floor(length * self.error_rate + 1e-9).astype(np.int64)

    def shared_grams(self, length: np.ndarray) -> np.ndarray:
        """Return the minimum number of q-grams that a passage shares with any valid match."""
        return length - self.q + 1 - self.edits(length) * self.q


def fold(character: str) -> str:
    """Lowercase an alphanumeric character, and map any other character to a space."""
    return character.lower()[0] if character.isalnum() else " "


def normalise(text: str) -> str:
    """Normalise a text for matching by applying ``fold`` and collapsing whitespace."""
    return " ".join("".join(map(fold, text)).split())


class PassageIndex:
    """An index of the q-grams and passages of items, which are concatenated into one array."""

    def __init__(self, items: list[str], tolerance: MatchTolerance) -> None:
        self.tolerance = tolerance
        self.band_stride = int(tolerance.edits(tolerance.passage_chars)) + 1
        normalised = [
            text if len(text) >= tolerance.min_chars else ""
            for text in map(normalise, items)
        ]
        self.symbols, item_starts = to_code_points(normalised, chr(_GAP))
        sizes = np.fromiter(map(len, normalised), np.int64, len(normalised))

        lengths = np.minimum(sizes, tolerance.passage_chars)
        self.needed = tolerance.shared_grams(lengths)
        self.n_passages = np.where(
            sizes > 0, 1 - (lengths - sizes) // tolerance.stride, 0
        )
        self.item_of, passage_numbers = expand_ranges(
            np.zeros_like(sizes), self.n_passages
        )
        offsets = np.minimum(
            passage_numbers * tolerance.stride, (sizes - lengths)[self.item_of]
        )
        self.starts, self.lengths = (
            item_starts[self.item_of] + offsets,
            lengths[self.item_of],
        )

        gram_ends = item_starts + np.maximum(sizes - tolerance.q + 1, 0)
        gram_items, gram_offsets = expand_ranges(item_starts, gram_ends)
        hashes = hash_ngrams(self.symbols, tolerance.q)[gram_offsets]
        sort_order = np.argsort(hashes)
        self.gram_items = gram_items[sort_order]
        self.gram_places = gram_offsets[sort_order]
        self.hashes, first_indices = np.unique(hashes[sort_order], return_index=True)
        self.firsts = np.append(first_indices, len(hashes))
        self.shift = 32 - min(len(self.hashes).bit_length() + 5, 24)
        self.is_known = np.zeros(2 ** (32 - self.shift), bool)
        self.is_known[self.hashes >> self.shift] = True

    def search(self, texts: list[str]) -> dict[str, np.ndarray]:
        """Return the best match of each passage in each text: fewest edits, then leftmost.

        The columns are the text's ``row``, the ``passage`` index, the number of ``edits``, and the
        ``start`` and ``end`` of the match as code point offsets into the original text.
        """
        symbols, source_offsets, text_starts = self._normalise_all(texts)
        matches = [np.zeros((4, 0), np.int64)]
        for hits in self._shared_grams(symbols, 0, len(symbols)):
            passages, diagonals = self._promising_bands(*hits)
            for batch_start in range(0, len(passages), _BANDS_AT_ONCE):
                batch = slice(batch_start, batch_start + _BANDS_AT_ONCE)
                matches.append(self._align(symbols, passages[batch], diagonals[batch]))
        passages, edits, starts, ends = np.concatenate(matches, axis=1)
        rows = (
            np.searchsorted(text_starts, source_offsets[(starts + ends) // 2], "right")
            - 1
        )
        ranked = np.lexsort((ends, starts, edits))
        _, first_indices = np.unique(
            (rows * len(self.starts) + passages)[ranked], return_index=True
        )
        best = ranked[first_indices]
        rows = rows[best]
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        return {
            "row": rows,
            "passage": passages[best],
            "edits": edits[best],
            "start": np.maximum(source_offsets[starts[best]] - text_starts[rows], 0),
            "end": np.minimum(
                source_offsets[ends[best] - 1] + 1 - text_starts[rows], sizes[rows]
            ),
        }

    def _normalise_all(
        self, texts: list[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Normalise texts into one array, tracking offsets, with padding that no match can span."""
        code_points, text_starts = to_code_points(texts, " " * self.band_stride)
        fold_table = np.bincount(code_points).astype(np.uint32)
        distinct_points = np.flatnonzero(fold_table)
        fold_table[distinct_points] = [
            ord(fold(chr(point))) for point in distinct_points
        ]
        folded = fold_table[code_points]
        gap_ends = np.append(text_starts, len(code_points))
        folded[expand_ranges(gap_ends - self.band_stride, gap_ends)[1]] = _GAP
        keep_mask = folded != _SPACE
        keep_mask[:-1] |= folded[1:] > _SPACE
        source_offsets = np.flatnonzero(keep_mask)
        symbols = folded[source_offsets]
        first_indices = np.searchsorted(source_offsets, text_starts)
        symbols[first_indices[symbols[first_indices] == _SPACE]] = _GAP
        return symbols, source_offsets, text_starts

    def _shared_grams(
        self, symbols: np.ndarray, start: int, end: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield text positions and matching index entries, bisecting ranges over the batch limits.

        The halves overlap by the maximum match length, so every match is fully contained in one.
        """
        overlap = self.tolerance.passage_chars + self.band_stride
        if end - start <= max(_SYMBOLS_AT_ONCE, 4 * overlap):
            hashes = hash_ngrams(symbols[start:end], self.tolerance.q)
            positions = np.flatnonzero(self.is_known[hashes >> self.shift])
            grams = np.searchsorted(self.hashes[:-1], hashes[positions])
            is_shared = self.hashes[grams] == hashes[positions]
            entry_starts = self.firsts[grams[is_shared]]
            entry_ends = self.firsts[grams[is_shared] + 1]
            if (
                entry_ends - entry_starts
            ).sum() <= _HITS_AT_ONCE or end - start <= 4 * overlap:
                position_indices, entries = expand_ranges(entry_starts, entry_ends)
                yield start + positions[is_shared][position_indices], entries
                return
        middle = (start + end) // 2
        yield from self._shared_grams(symbols, start, middle + overlap)
        yield from self._shared_grams(symbols, middle, end)

    def _promising_bands(
        self, positions: np.ndarray, entries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the passage and lowest diagonal of each band that reaches the q-gram lemma bound.

        Bands are first counted per item, which prunes nearly all spurious hits.
        """
        gram_offsets = self.gram_places[entries]
        diagonal_bins = (
            positions - gram_offsets + len(self.symbols)
        ) // self.band_stride + 1
        bin_keys = self.gram_items[entries] << 32 | diagonal_bins
        bands, counts = _count_in_bands(bin_keys)
        bands = bands[counts >= self.needed[bands >> 32]]
        is_retained = np.isin(bin_keys, np.append(bands, bands + 1))
        gram_offsets = gram_offsets[is_retained]
        diagonal_bins = diagonal_bins[is_retained]

        hit_indices, passages = expand_ranges(
            np.searchsorted(
                self.starts + self.lengths, gram_offsets + self.tolerance.q
            ),
            np.searchsorted(self.starts, gram_offsets, "right"),
        )
        bands, counts = _count_in_bands(passages << 32 | diagonal_bins[hit_indices])
        bands = bands[counts >= self.needed[self.item_of[bands >> 32]]]
        return bands >> 32, ((bands & 0xFFFFFFFF) - 1) * self.band_stride - len(
            self.symbols
        )

    def _align(
        self, symbols: np.ndarray, passages: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Run a vectorised, banded semi-global alignment of all passages against the text.

        Each DP cell stores its edit count times the band width, plus the band offset at which its
        path started. Returns the passage, edits, start and end of alignments within the edit limit.
        """
        width = 2 * self.band_stride
        lengths = self.lengths[passages]
        band_offsets = np.arange(width, dtype=np.int32)[:, None]
        steps = np.arange(lengths.max() + width)[:, None]
        band_starts = self.starts[passages] + diagonals
        passage_symbols = self.symbols.take(self.starts[passages] + steps, mode="clip")
        text_symbols = symbols.take(band_starts + steps, mode="clip")
        costs = np.tile(band_offsets, len(passages))
        for step in range(lengths.max()):
            next_costs = costs + np.int32(width) * (
                text_symbols[step : step + width] != passage_symbols[step]
            )
            np.minimum(next_costs[:-1], costs[1:] + width, out=next_costs[:-1])
            next_costs = (
                np.minimum.accumulate(next_costs - band_offsets * width)
                + band_offsets * width
            )
            costs = np.where(step < lengths, next_costs, costs)
        edits, start_offsets = np.divmod(costs.min(axis=0), width)
        spans = [
            band_starts + start_offsets,
            band_starts + lengths + costs.argmin(axis=0),
        ]
        return np.array([passages, edits, *spans])[
            :, edits <= self.tolerance.edits(lengths)
        ]


def _count_in_bands(bin_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count hits per band. A band is two adjacent bins of diagonals, keyed by the lower bin."""
    return np.unique(np.append(bin_keys, bin_keys - 1), return_counts=True)
