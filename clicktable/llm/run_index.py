"""A run-length compressed Burrows-Wheeler transform (BWT) index over the passages of a single task.

Duplicates add almost no runs to the BWT, so the index of repetitive text is much smaller than the text. The
suffix array is sampled only at run ends, which is enough to compute matching statistics.
"""

import numpy as np

from clicktable.llm.batches import counts_to_offsets, run_offsets


class RunLengthIndex:
    """A run-length BWT index. Positions refer to the concatenated passages, each followed by a unique terminator."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        passage_ids = np.arange(len(offsets) - 1)
        self.sizes = np.diff(offsets)
        self.terminators = offsets[1:] + passage_ids
        # Terminators sort before all bytes, so BWT row n corresponds to the end of passage n.
        self.text = np.insert(
            data.astype(np.int32) + len(passage_ids), offsets[1:], passage_ids
        )
        suffix_array = build_suffix_array(self.text)
        bwt = self.text[suffix_array - 1]
        bounds = run_offsets(bwt)
        self.run_starts = bounds[:-1]
        runs_by_symbol = _sort_with_indices(bwt[self.run_starts].astype(np.int64))[1]
        # For each run, store the LF-mapping target of its first row, and the suffix array sample at the end of
        # the run that maps to just before that target.
        self.run_targets, self.end_samples = np.empty(
            (2, len(runs_by_symbol)), np.int64
        )
        self.run_targets[runs_by_symbol] = counts_to_offsets(
            np.diff(bounds)[runs_by_symbol]
        )[:-1]
        self.end_samples[runs_by_symbol] = np.roll(
            suffix_array[bounds[1:] - 1][runs_by_symbol], 1
        )

    def matching_statistics(self, max_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length (up to ``max_length``) of each position's longest match among smaller suffixes.

        All passages are traversed backwards in lockstep. Within a run, the match extends by one byte. At the start
        of a run it jumps to the previous run's end sample; only these jumps require comparing text.
        """
        positions = np.arange(len(self.text))
        pointers = positions.copy()
        is_jump = np.ones(len(self.text), bool)
        rows = np.argsort(-self.sizes)
        passage_ends = self.terminators[rows]
        match_pos = self.terminators[rows - 1]
        active_counts = len(rows) - np.cumsum(np.bincount(self.sizes))[:-1]
        for step, num_active in enumerate(active_counts.tolist(), 1):
            run_idx = self.run_starts.searchsorted(rows[:num_active], "right") - 1
            offset_in_run = rows[:num_active] - self.run_starts[run_idx]
            text_pos = passage_ends[:num_active] - step
            is_run_start = offset_in_run == 0
            match_pos = (
                np.where(
                    is_run_start, self.end_samples[run_idx], match_pos[:num_active]
                )
                - 1
            )
            pointers[text_pos], is_jump[text_pos] = match_pos, is_run_start
            rows = self.run_targets[run_idx] + offset_in_run
        jumps = np.flatnonzero(is_jump)
        match_ends = jumps + self._common_lengths(jumps, pointers[jumps], max_length)
        return pointers, np.minimum(
            np.repeat(match_ends, np.diff(jumps, prepend=-1)) - positions, max_length
        )

    def _common_lengths(
        self, left: np.ndarray, right: np.ndarray, max_length: int
    ) -> np.ndarray:
        lengths = np.zeros(len(left), np.int64)
        matching_idx = np.flatnonzero(left != right)
        for length in range(max_length):
            matching_idx = matching_idx[
                self.text[left[matching_idx] + length]
                == self.text[right[matching_idx] + length]
            ]
            lengths[matching_idx] = length + 1
        return lengths

    def starts_earlier(self, length: int) -> np.ndarray:
        """Return a mask of the passage bytes that start a ``length``-byte substring with an earlier occurrence."""
        pointers, lengths = self.matching_statistics(length)
        positions = np.arange(len(pointers))
        # Full-length matches link all occurrences of a substring; pointer jumping finds the root that identifies it.
        unresolved = np.flatnonzero(lengths == length)
        roots = np.where(lengths == length, pointers, positions)
        while len(unresolved):
            parents = roots[unresolved]
            roots[unresolved] = grandparents = roots[parents]
            unresolved = unresolved[grandparents != parents]
        first_occurrence = positions.copy()
        np.minimum.at(first_occurrence, roots, positions)
        return np.delete(first_occurrence[roots] < positions, self.terminators)


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The last symbol of ``text`` must be unique."""
    ranks, width = text.astype(np.int64), 1
    while True:
        keys = ranks << int(ranks.max()).bit_length()
        keys[:-width] |= ranks[width:]
        keys, order = _sort_with_indices(keys)
        sorted_ranks = counts_to_offsets(keys[1:] != keys[:-1])
        if sorted_ranks[-1] == len(text) - 1:
            return order
        ranks[order] = sorted_ranks
        width *= 2


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted keys and their original indices. Packing both into one integer, if they fit, sorts much faster."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    packed = keys << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)
