"""Unigram models over a fixed subword vocabulary, where a word's probability is summed over all segmentations.

Each word is prefixed with one space, and pieces can contain a space only as their first byte. A text's lattice is
therefore the concatenation of its word lattices, so fitting needs only word counts and scoring only distinct words.
Words are further split into segments at byte pairs that occur in no piece, which keeps text without spaces cheap.
Long segments that cannot be split, such as DNA sequences or runs of dashes, are processed in windows.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from clicktable.llm.batches import (
    Words,
    concat_aranges,
    map_batches,
    counts_to_offsets,
    to_byte_buffer,
    run_offsets,
)
from clicktable.llm.shuffles import checkpoint_and_release_shuffles

_SPACE, _NEVER_IN_TEXT = ord(" "), 0xFF
_BYTES_PER_LATTICE = 1 << 17
_BYTES_PER_WINDOW = 1 << 12

# Weight of the vocabulary prior, expressed as an equivalent number of training pieces.
_PRIOR_PSEUDOCOUNT = 1000.0


@dataclass
class Vocabulary:
    """Subword pieces as UTF-8 bytes, with prior probabilities derived from their scores. Every byte is a piece."""

    pieces: list[bytes]
    prior: np.ndarray

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a SentencePiece model.

        Unigram model scores are log probabilities. BPE model scores are negated integer ranks, which are
        converted to probabilities using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=path)
        ids = [
            i
            for i in range(len(model))
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        ]
        scores = np.array([model.get_score(i) for i in ids])
        scores_are_ranks = np.all(scores == np.round(scores))
        weights = (
            1 / (1 + np.minimum(-scores, len(ids)))
            if scores_are_ranks
            else np.exp(scores)
        )
        pieces = (
            model.id_to_piece(i).replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()
            for i in ids
        )
        return cls.of(dict(zip(pieces, weights)))

    @classmethod
    def of(cls, weights: dict[bytes, float]) -> "Vocabulary":
        """Build a vocabulary from the pieces that can occur in a word. Missing single bytes get the minimum weight."""
        usable = {
            piece: weight for piece, weight in weights.items() if b" " not in piece[1:]
        }
        usable = (
            dict.fromkeys((bytes([byte]) for byte in range(256)), min(usable.values()))
            | usable
        )
        prior = np.fromiter(usable.values(), np.float64)
        return cls(list(usable), prior / prior.sum())

    @cached_property
    def longest_piece(self) -> int:
        return max(map(len, self.pieces))

    @cached_property
    def joins(self) -> np.ndarray:
        """Boolean lookup table of the byte pairs that are adjacent in at least one piece."""
        table = np.zeros((256, 256), bool)
        for pair in {pair for piece in self.pieces for pair in pairwise(piece)}:
            table[pair] = True
        return table

    @cached_property
    def backward_trie(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Trie of the reversed pieces, where a piece's last byte is also the ID of its initial state.

        Returns each state's piece ID (or -1) and the transition tables ``base`` and ``step``. The next state is
        ``base[state] + step[state, byte]``; a step of 0 means there is no transition.
        """
        piece_ids = {
            piece[::-1]: piece_id for piece_id, piece in enumerate(self.pieces)
        }
        prefixes = {
            path[:size] for path in piece_ids for size in range(1, len(path) + 1)
        }
        states = {
            path: state
            for state, path in enumerate(
                sorted(prefixes, key=lambda path: (len(path), path))
            )
        }
        base = np.zeros(len(states), np.int64)
        step = np.zeros((len(states), 256), np.uint8)
        for path, state in states.items():
            if len(path) > 1:
                parent = states[path[:-1]]
                base[parent] = base[parent] or state - 1
                step[parent, path[-1]] = state - base[parent]
        return np.array([piece_ids.get(path, -1) for path in states]), base, step


class Lattice:
    """Segmentation lattice for a batch of text segments. Nodes are byte boundaries and edges are pieces.

    Edges are sorted by the depth of their target node within its segment, so each pass is vectorised across segments.
    """

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray):
        # Node t follows data[t], so prepend a sentinel byte to each segment to represent its start node.
        data = np.insert(
            data[offsets[0] : offsets[-1]], offsets[:-1] - offsets[0], _NEVER_IN_TEXT
        )
        sizes = np.diff(offsets) + 1
        depth = concat_aranges(sizes).astype(np.min_scalar_type(sizes.max()))
        self.node_count = len(data)
        self.last_nodes = np.cumsum(sizes) - 1
        self.targets = np.argsort(depth, kind="stable")[len(sizes) :]
        self.level_offsets = counts_to_offsets(np.bincount(depth)[1:]).tolist()
        self._find_edges(vocabulary, data)

    def _find_edges(self, vocabulary: Vocabulary, data: np.ndarray) -> None:
        state_to_piece, base, step = vocabulary.backward_trie
        self.degree = np.zeros(len(self.targets), np.int64)
        active = np.arange(len(self.targets))
        states = data[self.targets].astype(np.int64)
        matches = []
        for length in count(1):
            pieces = state_to_piece[states]
            matched = np.flatnonzero(pieces >= 0)
            ends = active[matched]
            matches.append((ends, self.degree[ends], pieces[matched]))
            self.degree[ends] += 1
            steps = step[states, data[self.targets[active] - length]]
            remaining = np.flatnonzero(steps)
            if not len(remaining):
                break
            active = active[remaining]
            states = base[states[remaining]] + steps[remaining]
        self.edge_offsets = counts_to_offsets(self.degree)
        self.sources, self.pieces = np.empty((2, self.edge_offsets[-1]), np.int64)
        for length, (ends, ranks, pieces) in enumerate(matches, 1):
            edges = self.edge_offsets[ends] + ranks
            self.sources[edges], self.pieces[edges] = (
                self.targets[ends] - length,
                pieces,
            )

    def _forward(self, edge_weights: np.ndarray) -> np.ndarray:
        """Run the forward pass, returning the log of the total probability of all paths into each node."""
        alpha = np.zeros(self.node_count)
        for start, end in pairwise(self.level_offsets):
            edges = slice(self.edge_offsets[start], self.edge_offsets[end])
            group_offsets = self.edge_offsets[start:end] - edges.start
            path_scores = alpha[self.sources[edges]] + edge_weights[edges]
            max_scores = np.maximum.reduceat(path_scores, group_offsets)
            scaled_probs = np.exp(
                path_scores - max_scores.repeat(self.degree[start:end])
            )
            alpha[self.targets[start:end]] = max_scores + np.log(
                np.add.reduceat(scaled_probs, group_offsets)
            )
        return alpha

    def log_likelihoods(self, piece_weights: np.ndarray) -> np.ndarray:
        """Return each segment's log probability, given the piece log probabilities."""
        return self._forward(piece_weights[self.pieces])[self.last_nodes]

    def add_expected_uses(
        self,
        totals: np.ndarray,
        model_weights: np.ndarray,
        model: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        """Add the expected piece counts under each segment's ``model`` to ``totals``.

        Each segment's count is propagated backward from its last node in proportion to the edge probabilities.
        """
        flat_indices = (
            model.repeat(np.diff(self.last_nodes, prepend=-1))[self.sources]
            * model_weights.shape[1]
            + self.pieces
        )
        edge_weights = model_weights.ravel()[flat_indices]
        alpha = self._forward(edge_weights)
        edge_counts = np.exp(
            alpha[self.sources] + edge_weights - alpha[self.targets].repeat(self.degree)
        )
        visits = np.zeros(self.node_count)
        visits[self.last_nodes] = counts
        for end, start in pairwise(reversed(self.level_offsets)):
            edges = slice(self.edge_offsets[start], self.edge_offsets[end])
            edge_counts[edges] *= visits[self.targets[start:end]].repeat(
                self.degree[start:end]
            )
            visits[self.sources[edges]] += edge_counts[edges]
        np.add.at(totals.ravel(), flat_indices, edge_counts)


class WindowedLattice:
    """Equivalent of ``Lattice`` for a single segment that is too long to batch with others.

    Edges are built one window at a time and processed sequentially, so only two numbers per byte stay in memory.
    """

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray):
        self._vocabulary, self._data = vocabulary, data
        self._windows = range(0, len(data), _BYTES_PER_WINDOW)

    def _edges(self, offset: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sources, targets and pieces of the edges ending in the window at ``offset``, sorted by target."""
        start = max(0, offset - self._vocabulary.longest_piece)
        stop = min(offset + _BYTES_PER_WINDOW, len(self._data))
        lattice = Lattice(self._vocabulary, self._data, np.array([start, stop]))
        targets = start + lattice.targets.repeat(lattice.degree)
        in_window = targets > offset
        return (
            start + lattice.sources[in_window],
            targets[in_window],
            lattice.pieces[in_window],
        )

    def _forward(self, piece_weights: np.ndarray) -> np.ndarray:
        alpha = memoryview(np.full(len(self._data) + 1, -np.inf))
        alpha[0] = 0.0
        for sources, targets, pieces in map(self._edges, self._windows):
            for source, target, weight in zip(
                sources.tolist(), targets.tolist(), piece_weights[pieces].tolist()
            ):
                low, high = alpha[target], alpha[source] + weight
                if low > high:
                    low, high = high, low
                alpha[target] = high + math.log1p(math.exp(low - high))
        return np.asarray(alpha)

    def log_likelihoods(self, piece_weights: np.ndarray) -> np.ndarray:
        return self._forward(piece_weights)[-1:]

    def add_expected_uses(
        self,
        totals: np.ndarray,
        model_weights: np.ndarray,
        model: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        piece_weights = model_weights[model.item()]
        alpha = self._forward(piece_weights)
        visits = memoryview(np.zeros(len(self._data) + 1))
        visits[-1] = float(counts.item())
        for sources, targets, pieces in map(self._edges, reversed(self._windows)):
            edge_probs = np.exp(alpha[sources] + piece_weights[pieces] - alpha[targets])
            # Renormalise per node: the sums lose precision deep into a segment, and the error would compound.
            local_targets = targets - targets[0]
            edge_probs /= np.bincount(local_targets, edge_probs)[local_targets]
            for source, target, prob in zip(
                *(values[::-1].tolist() for values in (sources, targets, edge_probs))
            ):
                visits[source] += prob * visits[target]
            np.add.at(
                totals[model.item()], pieces, edge_probs * np.asarray(visits)[targets]
            )


def _build_lattices(
    vocabulary: Vocabulary, words: pa.Array
) -> Iterator[tuple[np.ndarray, Lattice | WindowedLattice]]:
    """Yield lattices of bounded size, each paired with the word indices of its segments."""
    data, offsets = to_byte_buffer(words)
    data = np.insert(data, offsets[:-1], _SPACE)
    starts = np.flatnonzero(~vocabulary.joins[np.roll(data, 1), data])
    word_indices = np.cumsum(data[starts] == _SPACE) - 1
    offsets = np.append(starts, len(data))
    is_long = np.diff(offsets) > _BYTES_PER_WINDOW
    for first, end in pairwise(
        run_offsets(starts // _BYTES_PER_LATTICE, np.where(is_long, starts, -1))
    ):
        if is_long[first]:
            yield word_indices[first:end], WindowedLattice(
                vocabulary, data[offsets[first] : offsets[end]]
            )
        else:
            yield word_indices[first:end], Lattice(
                vocabulary, data, offsets[first : end + 1]
            )


def text_log_likelihoods(
    words: Words, vocabulary: Vocabulary, model_weights: np.ndarray
) -> np.ndarray:
    """Return the natural log probability of each text's words, with one row per model in ``model_weights``."""
    word_scores = np.zeros((len(model_weights), len(words.distinct)))
    for word_indices, lattice in _build_lattices(vocabulary, words.distinct):
        for totals, piece_weights in zip(word_scores, model_weights):
            np.add.at(totals, word_indices, lattice.log_likelihoods(piece_weights))
    return np.array([words.totals(scores) for scores in word_scores])


def expected_piece_counts(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, model_weights: np.ndarray
) -> np.ndarray:
    """Compute the expected piece counts for each model (the E-step) from batches of ``count_words`` output."""
    totals = np.zeros(model_weights.shape)
    for batch in batches:
        model_ids = batch["model"].to_numpy()
        word_counts = batch["n"].to_numpy()
        for word_indices, lattice in _build_lattices(vocabulary, batch["word"]):
            lattice.add_expected_uses(
                totals,
                model_weights,
                model_ids[word_indices],
                word_counts[word_indices],
            )
    return totals


def count_words(
    texts: DataFrame, tokenize: Callable[[pa.Array], Words] = Words.of
) -> DataFrame:
    """Count the words in ``text`` for each ``model`` ID.

    Returns a checkpointed DataFrame of ``model``, ``word`` (binary) and the count ``n``.
    """

    def count_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        columns = tokenize(batch["text"]).tally(batch["model"].to_numpy())
        yield pa.record_batch(list(columns), names=["model", "word", "n"])

    partial_counts = map_batches(
        texts.select("model", "text"), count_batch, "model long, word binary, n long"
    )
    return checkpoint_and_release_shuffles(
        partial_counts.groupBy("model", "word").agg(F.sum("n").alias("n"))
    )


def fit_piece_weights(
    word_counts: DataFrame,
    vocabulary: Broadcast,
    num_models: int,
    iterations: int,
    other_events: float = 0,
) -> np.ndarray:
    """Fit piece log probabilities, one row per model, by expectation maximisation starting from the vocabulary prior.

    Each iteration makes one pass over the word counts and collects at most one value per model and piece.
    ``other_events`` is the count of non-piece events, such as end-of-sequence tokens, to reserve probability mass for.
    """
    prior = vocabulary.value.prior
    expected_counts = np.zeros((num_models, len(prior)))

    def compute_smoothed_log_probs() -> np.ndarray:
        counts = expected_counts + _PRIOR_PSEUDOCOUNT * prior
        return np.log(counts / (counts.sum(axis=1, keepdims=True) + other_events))

    for _ in range(iterations):
        weights = word_counts.sparkSession.sparkContext.broadcast(
            compute_smoothed_log_probs()
        )
        e_step = partial(_emit_expected_counts, vocabulary, weights)
        partial_counts = word_counts.mapInArrow(e_step, "slot long, uses double")
        totals = (
            partial_counts.groupBy("slot").agg(F.sum("uses").alias("uses")).toArrow()
        )
        expected_counts.fill(0)
        expected_counts.flat[totals["slot"].to_numpy()] = totals["uses"].to_numpy()
        weights.unpersist()
    return compute_smoothed_log_probs()


def _emit_expected_counts(
    vocabulary: Broadcast, weights: Broadcast, batches: Iterator[pa.RecordBatch]
):
    totals = expected_piece_counts(batches, vocabulary.value, weights.value).ravel()
    nonzero_indices = np.flatnonzero(totals)
    yield pa.record_batch({"slot": nonzero_indices, "uses": totals[nonzero_indices]})
