"""Approximate multi-pattern string matching based on the q-gram lemma.

A passage of n characters that matches with at most k edits shares at least n + 1 - q * (k + 1) q-grams with the text,
and these lie on k + 1 adjacent diagonals (Jokinen and Ukkonen, 1991; Rasmussen, Stoye and Myers, 2006). Filtering on
shared q-gram counts in overlapping diagonal bands therefore produces no false negatives. The few bands that reach the
threshold are verified with a banded alignment.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tiermap.llm.characters import hash_ngrams

# Per-batch limits that bound memory use: text characters, q-gram hits and candidate regions to align.
_SEGMENT_CHARS = 1 << 17
_SEGMENT_HITS = 200_000
_ALIGNED_REGIONS = 8192


@dataclass(frozen=True)
class MatchTolerance:
    """Thresholds that define an approximate match of an item.

    Every sliding window of `passage_chars` characters in an item is a passage. A shorter item is a single passage, and
    items shorter than `min_chars` are too generic to search for. A match may have up to `error_rate` edits per passage
    character, rounded down. `gram_chars` affects only performance.
    """

    passage_chars: int = 64
    min_chars: int = 30
    error_rate: float = 0.08
    gram_chars: int = 9

    def __post_init__(self) -> None:
        if not 0 < self.min_chars <= self.passage_chars:
            raise ValueError("min_chars must lie between 1 and passage_chars")
        if (
            self.shared_grams(np.arange(self.min_chars, self.passage_chars + 1)).min()
            < 1
        ):
            raise ValueError(
                "An occurrence might share no q-gram with its passage; lower gram_chars or error_rate"
            )

    def budget(self, lengths: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance for each passage length."""
        return (np.asarray(lengths) * self.error_rate + 1e-9).astype(np.int64)

    def shared_grams(self, lengths: np.ndarray) -> np.ndarray:
        """Return the q-gram lemma's lower bound on shared q-grams for each passage length."""
        return lengths + 1 - self.gram_chars * (self.budget(lengths) + 1)


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand [start, end) ranges into parallel arrays of range indices and values."""
    sizes = ends - starts
    range_ids = np.arange(len(sizes)).repeat(sizes)
    return range_ids, np.arange(len(range_ids)) + (ends - np.cumsum(sizes))[range_ids]


class PassageIndex:
    """A q-gram hash index over item passages. Items are given as arrays of nonzero code points."""

    def __init__(self, items: Sequence[np.ndarray], tolerance: MatchTolerance):
        self._tolerance = tolerance
        # Bands overlap: each is two steps wide, with a stride of one step.
        self._step = int(tolerance.budget(tolerance.passage_chars)) + 1
        # Concatenated texts must be separated by this many zeros so that no match spans two texts.
        self.gap = self._step

        sizes = np.array([len(item) for item in items])
        self._codes = np.concatenate(items)
        self._item_at = np.arange(len(items), dtype=np.int32).repeat(sizes)
        # Per item: passage length, start offsets of the first and last passages, and minimum q-gram hits per passage.
        self._lengths = sizes.clip(max=tolerance.passage_chars)
        self._first_starts, self._last_starts = (
            np.cumsum(sizes) - sizes,
            np.cumsum(sizes) - self._lengths,
        )
        self._needed = tolerance.shared_grams(self._lengths)

        hashes = hash_ngrams(self._codes, tolerance.gram_chars)
        self._places = np.argsort(hashes).astype(np.int32)
        self._hashes = hashes[self._places]
        bucket_bits = min(len(hashes).bit_length() + 4, 22)
        self._shift = np.uint32(32 - bucket_bits)
        bucket_sizes = np.bincount(hashes >> self._shift, minlength=1 << bucket_bits)
        self._is_filled = bucket_sizes > 0
        self._bucket_starts = np.append(0, np.cumsum(bucket_sizes)).astype(np.int32)

    def search(self, text: np.ndarray) -> Iterator[np.ndarray]:
        """Yield passage matches as arrays with columns (item, start, end, edits). Results may contain duplicates."""
        margin = self._tolerance.passage_chars + 2 * self._step
        padded = np.pad(text, margin)
        pending = [
            (start, _SEGMENT_CHARS)
            for start in range(margin, margin + len(text), _SEGMENT_CHARS)
        ]
        while pending:
            start, size = pending.pop()
            hashes = hash_ngrams(
                text[start - margin : start + size], self._tolerance.gram_chars
            )
            buckets = hashes >> self._shift
            probes = np.flatnonzero(self._is_filled.take(buckets))
            bucket_starts = self._bucket_starts[buckets[probes]]
            bucket_ends = self._bucket_starts[buckets[probes] + 1]
            if (bucket_ends - bucket_starts).sum() > _SEGMENT_HITS and size > margin:
                pending += [(start, size // 2), (start + size // 2, size // 2)]
                continue

            probe_ids, entries = _expand_ranges(bucket_starts, bucket_ends)
            is_hit = self._hashes[entries] == hashes[probes[probe_ids]]
            passage_starts, text_starts = self._filter(
                probes[probe_ids[is_hit]], self._places[entries[is_hit]]
            )
            for batch_start in range(0, len(passage_starts), _ALIGNED_REGIONS):
                batch = slice(batch_start, batch_start + _ALIGNED_REGIONS)
                yield self._align(
                    padded, passage_starts[batch], start + text_starts[batch]
                ) - (0, margin, margin, 0)

    def _filter(
        self, text_offsets: np.ndarray, item_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the passage start and earliest text start of each region that meets the q-gram hit threshold.

        Passages are identified by their start offset. A passage meets a threshold of t if it contains t consecutive
        hits from one band. Each such run of hits maps to a range of passages, which avoids recounting a hit for every
        passage that contains it.
        """
        # Pack the band into the key's upper 32 bits. Each hit belongs to its diagonal's band and the previous band.
        keys = (text_offsets - item_offsets) // self._step << 32 | item_offsets
        bands, offsets = np.divmod(np.sort(np.append(keys, keys - (1 << 32))), 1 << 32)
        run_ends = np.arange(len(offsets)) + self._needed[self._item_at[offsets]] - 1
        run_starts = np.flatnonzero(
            (run_ends < len(offsets)) & (bands.take(run_ends, mode="clip") == bands)
        )
        bands = bands[run_starts]
        item_ids = self._item_at[offsets[run_starts]]

        min_starts = (
            offsets[run_ends[run_starts]]
            + self._tolerance.gram_chars
            - self._lengths[item_ids]
        )
        range_starts = bands << 32 | np.maximum(
            min_starts, self._first_starts[item_ids]
        )
        range_ends = (
            bands << 32
            | np.minimum(offsets[run_starts], self._last_starts[item_ids]) + 1
        )
        range_starts, range_ends = (
            range_starts[range_starts < range_ends],
            range_ends[range_starts < range_ends],
        )
        # The ranges are sorted, so clamping each start to the previous end deduplicates the regions.
        np.maximum(range_starts[1:], range_ends[:-1], out=range_starts[1:])
        bands, passage_starts = np.divmod(
            _expand_ranges(range_starts, range_ends)[1], 1 << 32
        )
        return passage_starts, bands * self._step + passage_starts

    def _align(
        self, text: np.ndarray, passage_starts: np.ndarray, text_starts: np.ndarray
    ) -> np.ndarray:
        """Run a vectorised banded alignment of the passages and return the matches within their edit budget.

        Each dynamic programming cell encodes edit distance * band width + the diagonal where its alignment started.
        """
        band_width = 2 * self._step
        item_ids = self._item_at[passage_starts]
        lengths = self._lengths[item_ids]
        passage_codes = self._codes.take(
            np.arange(lengths.max())[:, None] + passage_starts, mode="clip"
        )
        text_codes = text.take(
            np.arange(lengths.max() + band_width)[:, None] + text_starts, mode="clip"
        )
        cell_dtype = np.min_scalar_type((lengths.max() + 2) * band_width)
        edit_cost = cell_dtype.type(band_width)
        min_length = lengths.min()

        cells = np.arange(band_width, dtype=cell_dtype)[:, None].repeat(
            len(passage_starts), axis=1
        )
        for row, row_codes in enumerate(passage_codes):
            next_cells = (
                cells + (text_codes[row : row + band_width] != row_codes) * edit_cost
            )
            np.minimum(next_cells[:-1], cells[1:] + edit_cost, out=next_cells[:-1])
            for prev_diagonal, diagonal in pairwise(next_cells):
                np.minimum(diagonal, prev_diagonal + edit_cost, out=diagonal)
            cells = (
                next_cells
                if row < min_length
                else np.where(row < lengths, next_cells, cells)
            )

        edits, start_diagonals = np.divmod(
            cells.min(axis=0).astype(np.int64), band_width
        )
        matches = np.column_stack(
            [
                item_ids,
                text_starts + start_diagonals,
                text_starts + lengths + cells.argmin(axis=0),
                edits,
            ]
        )
        return matches[edits <= self._tolerance.budget(lengths)]
