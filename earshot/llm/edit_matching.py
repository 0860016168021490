"""Approximate substring matching with a pigeonhole filter.

A match with at most k edits contains at least one of the item's k + 1 pieces unchanged. Likewise,
if consecutive pieces are grouped into runs, some run of n pieces has fewer than n edits and contains
an unchanged piece (Navarro and Baeza-Yates 1999). Exact piece hits are therefore verified first
against their run, which fits in a machine word, and only the few remaining candidates are verified
against the full item. The filter has no false negatives.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import chain, islice

import ahocorasick
import numpy as np

_WORD_BITS = 64
_PIECES_PER_RUN = 3
# Runs are compared on the low bits of their code points, which can only lower a distance.
_FOLDED_ALPHABET = 128
_HIT_BATCH_SIZE = 20_000


def normalised(text: str) -> str:
    """Lowercase the text and collapse whitespace to single spaces between words."""
    return " ".join(text.lower().split())


def iter_myers_distances(match_masks: Iterable, pattern_length, last_bit) -> Iterator:
    """Yield the minimum edit distance of a match ending at each text position (Myers 1999).

    `match_masks` holds, for each text character, a bitmask of its positions in the pattern. Use
    Python integers for one pattern of any length, or `uint64` arrays to vectorise over many short
    patterns.
    """
    full_mask = last_bit | (last_bit - 1)
    v_pos = full_mask
    v_neg = full_mask & 0
    distance = pattern_length
    for mask in match_masks:
        diag_zero = (((mask & v_pos) + v_pos) ^ v_pos) | mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance = distance + (h_pos & last_bit != 0) - (h_neg & last_bit != 0)
        h_pos <<= 1
        v_pos = ((h_neg << 1) | ~(diag_zero | h_pos)) & full_mask
        v_neg = h_pos & diag_zero & full_mask
        yield distance


def substring_edit_distance(item: str, text: str) -> int:
    """Return the minimum edit distance between `item` and any substring of `text`."""
    if item in text:
        return 0
    char_masks: dict[str, int] = {}
    for position, char in enumerate(item):
        char_masks[char] = char_masks.get(char, 0) | 1 << position
    match_masks = (char_masks.get(char, 0) for char in text)
    return min(
        iter_myers_distances(match_masks, len(item), 1 << len(item) - 1),
        default=len(item),
    )


class ItemMatcher:
    """Finds approximate matches of normalised, non-empty items in normalised texts."""

    def __init__(self, items: Sequence[str], error_rate: float):
        self.items = items
        self.budgets = [int(error_rate * len(item)) for item in items]
        self.automaton = ahocorasick.Automaton()
        pieces, runs = [], []
        for item_idx, (item, max_edits) in enumerate(zip(items, self.budgets)):
            num_pieces = max_edits + 1
            bounds = [len(item) * i // num_pieces for i in range(num_pieces + 1)]
            pieces_per_run = max(1, min(_PIECES_PER_RUN, _WORD_BITS // (bounds[1] + 1)))
            for run in np.array_split(
                range(num_pieces), -(-num_pieces // pieces_per_run)
            ):
                start, end = bounds[run[0]], bounds[run[-1] + 1]
                for i in run:
                    piece = item[bounds[i] : bounds[i + 1]]
                    if piece not in self.automaton:
                        self.automaton.add_word(piece, [])
                    self.automaton.get(piece).append(len(pieces))
                    pieces.append(
                        (item_idx, bounds[i + 1] - 1, len(runs), start, len(run) - 1)
                    )
                runs.append(item[start:end][:_WORD_BITS])
        self.automaton.make_automaton()
        self.pieces = np.array(pieces, np.int64)
        self.run_lengths = np.array([len(run) for run in runs], np.int8)
        self.run_places = np.zeros((len(runs), _FOLDED_ALPHABET), np.uint64)
        for char_masks, run in zip(self.run_places, runs):
            np.bitwise_or.at(
                char_masks,
                _to_reduced_alphabet(run),
                1 << np.arange(len(run), dtype=np.uint64),
            )

    def search(self, texts: Sequence[str]) -> dict[tuple[int, int], int]:
        """Map (text index, item index) to edit distance for matches within the item's edit limit."""
        joined = "\n".join(texts)
        codes = _to_reduced_alphabet(joined)
        offsets = np.cumsum([0] + [len(text) + 1 for text in texts])
        hits = chain.from_iterable(
            (end, piece_id)
            for end, piece_ids in self.automaton.iter(joined)
            for piece_id in piece_ids
        )
        # Bucket candidates into windows of one item length so nearby hits are verified together.
        candidates = set()
        while (
            hit_batch := np.fromiter(islice(hits, 2 * _HIT_BATCH_SIZE), np.int64)
        ).size:
            for end, item_idx, start in self._passing_their_run(
                codes, hit_batch[::2], hit_batch[1::2]
            ):
                text_idx = int(np.searchsorted(offsets, end, "right")) - 1
                window_idx = max(0, start - offsets[text_idx]) // len(
                    self.items[item_idx]
                )
                candidates.add((text_idx, item_idx, window_idx))
        matches: dict[tuple[int, int], int] = {}
        for text_idx, item_idx, window_idx in candidates:
            length = len(self.items[item_idx])
            max_edits = self.budgets[item_idx]
            window = slice(
                max(0, window_idx * length - max_edits),
                (window_idx + 2) * length + max_edits,
            )
            distance = substring_edit_distance(
                self.items[item_idx], texts[text_idx][window]
            )
            if distance <= matches.get((text_idx, item_idx), max_edits):
                matches[text_idx, item_idx] = distance
        return matches

    def _passing_their_run(
        self, codes: np.ndarray, hit_ends: np.ndarray, piece_ids: np.ndarray
    ) -> list:
        """Return [hit end, item index, implied item start] for hits that pass run verification."""
        item_indices, piece_ends, run_ids, run_starts, max_edits = self.pieces[
            piece_ids
        ].T
        item_starts = hit_ends - piece_ends
        run_lengths = self.run_lengths[run_ids]
        scan_starts = item_starts + run_starts - max_edits
        row_offsets = run_ids * _FOLDED_ALPHABET
        match_masks = (
            self.run_places.take(
                row_offsets + codes.take(scan_starts + step, mode="clip")
            )
            for step in range((run_lengths + 2 * max_edits).max())
        )
        last_bits = 1 << (run_lengths - 1).astype(np.uint64)
        distances = reduce(
            np.minimum, iter_myers_distances(match_masks, run_lengths, last_bits)
        )
        return np.column_stack([hit_ends, item_indices, item_starts])[
            distances <= max_edits
        ].tolist()


def _to_reduced_alphabet(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint8)[::4] % _FOLDED_ALPHABET
