"""Task-local MinHash signatures of shingle sets, with Bayesian pruning and exact verification of candidate pairs."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from clicktable.llm.batches import (
    Words,
    to_list_array,
    counts_to_offsets,
    to_byte_buffer,
)

HASH_TYPE = np.dtype("<u2")

_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for texts with Jaccard similarity of at least ``percent``, over ``shingle_words``-word shingles.

    The number of bands is chosen so that a pair exactly at the threshold shares no band with probability at most
    ``miss_probability``. Signatures are then compared ``bands_per_batch`` bands at a time, and a pair is pruned once
    the posterior probability that it is similar falls below that batch's share of ``miss_probability``.
    """

    percent: int = 75
    shingle_words: int = 5
    miss_probability: float = 1e-6
    hashes_per_band: int = 5
    bands_per_batch: int = 6
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.percent < 100 and 0 < self.miss_probability < 1):
            raise ValueError(
                "the percentage must lie between 0 and 100, and the miss probability between 0 and 1"
            )

    @cached_property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_probability)
            / math.log1p(-((self.percent / 100) ** self.hashes_per_band))
        )

    @cached_property
    def batches(self) -> list[tuple[int, int, int]]:
        """Return each batch's band range and the minimum cumulative hash matches a pair needs to avoid pruning.

        Under a uniform prior, m matches in n hashes give the posterior Beta(m + 1, n - m + 1). Its mass above the
        threshold t equals the probability of at most m successes in n + 1 trials with success probability t.
        """
        band_ranges = list(
            pairwise([*range(0, self.bands, self.bands_per_batch), self.bands])
        )
        log_p = math.log(self.percent / 100)
        log_q = math.log1p(-self.percent / 100)

        def get_min_matches(trials: int) -> int:
            pmf = (
                math.exp(
                    math.log(math.comb(trials, m)) + m * log_p + (trials - m) * log_q
                )
                for m in range(trials)
            )
            return sum(
                cdf < self.miss_probability / len(band_ranges)
                for cdf in accumulate(pmf)
            )

        return [
            (start, end, get_min_matches(end * self.hashes_per_band + 1))
            for start, end in band_ranges
        ]

    def shingle_hashes(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's sorted, distinct 64-bit shingle hashes. A text with too few words forms one shingle."""
        words = Words.of(texts)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words.distinct.to_pylist()), np.uint64
        )[words.codes]
        factors = np.random.default_rng(self.seed).integers(
            0, 2**64, self.shingle_words, np.uint64
        ) | np.uint64(1)
        for start, end in pairwise(counts_to_offsets(words.per_text).tolist()):
            if start == end:
                yield hashes[:0]
                continue
            shingles = np.sort(np.correlate(hashes[start:end], factors[: end - start]))
            yield shingles[np.append(True, shingles[1:] != shingles[:-1])]

    def sketch(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Compute each text's distinct shingle count, shingle set ``digest`` and MinHash ``signature``."""
        num_perm = self.bands * self.hashes_per_band
        factors = np.random.default_rng([self.seed, 1]).integers(
            0, 2**32, (num_perm, 1), np.uint32
        ) | np.uint32(1)
        sizes, digests, signatures = [], [], []
        for shingles in self.shingle_hashes(batch["text"]):
            values = (shingles >> np.uint64(32)).astype(np.uint32)
            minima = np.full(num_perm, 2**32 - 1, np.uint32)
            for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
                np.minimum(
                    minima,
                    (factors * values[start : start + _SHINGLE_BATCH_SIZE]).min(axis=1),
                    out=minima,
                )
            sizes.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            signatures.append(minima.astype(HASH_TYPE).tobytes())
        names = ["doc_id", "n_shingles", "digest", "signature"]
        yield pa.record_batch([batch["doc_id"], sizes, digests, signatures], names)

    def screen(self, tile: pa.Table) -> pa.Table:
        """Prune a tile's row-column pairs by signature and return the documents in the remaining candidate pairs.

        Each pair appears once, in the ``partners`` of its row document. Pairs that collide in an earlier band than
        the tile's are skipped because that band handles them.
        """
        doc_ids, components, band, is_probe, is_row, is_column = (
            tile[name].to_numpy()
            for name in (
                "doc_id",
                "component_id",
                "band",
                "seeks",
                "is_row",
                "is_column",
            )
        )
        signatures = (
            to_byte_buffer(tile["signature"].combine_chunks())[0]
            .view(HASH_TYPE)
            .reshape(len(doc_ids), self.bands, -1)
        )
        is_reverse_pair = is_probe & (doc_ids[:, None] > doc_ids)
        left, right = np.nonzero(
            is_row[:, None]
            & is_column
            & (components[:, None] != components)
            & ~is_reverse_pair
        )
        matches = np.zeros(len(left), np.int64)
        for start, end, min_matches in self.batches:
            if not len(left):
                break
            band_matches = (
                signatures[left, start:end] == signatures[right, start:end]
            ).sum(axis=2, dtype=np.int16)
            earlier_collisions = (band_matches == self.hashes_per_band) & (
                np.arange(start, end) < band[left, None]
            )
            matches += band_matches.sum(axis=1)
            is_candidate = (matches >= min_matches) & ~earlier_collisions.any(axis=1)
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
        partners = to_list_array(
            doc_ids[right], counts_to_offsets(np.bincount(left, minlength=len(doc_ids)))
        )
        adjacency = tile.select(
            ["bucket", "tile", "doc_id", "component_id"]
        ).append_column("partners", partners)
        return adjacency.take(np.union1d(left, right))

    def verify(self, tile: pa.Table) -> pa.Table:
        """Return component edges for pairs that pass the exact Jaccard check, skipping pairs already connected."""
        doc_ids = tile["doc_id"].to_pylist()
        texts, components = (
            dict(zip(doc_ids, tile[name].to_pylist()))
            for name in ("content", "component_id")
        )
        parents: dict[int, int] = {}

        @cache
        def get_shingles(doc_id: int) -> set[tuple[bytes, ...]]:
            words = texts[doc_id].lower().split()
            return set(
                zip(
                    *(
                        words[shift:]
                        for shift in range(min(len(words), self.shingle_words))
                    )
                )
            )

        def find_root(doc_id: int) -> int:
            while components[doc_id] in parents:
                components[doc_id] = parents[components[doc_id]]
            return components[doc_id]

        for left, partners in sorted(zip(doc_ids, tile["partners"].to_pylist())):
            for right in sorted(partners):
                min_root, max_root = sorted([find_root(left), find_root(right)])
                if min_root != max_root:
                    overlap = len(get_shingles(left) & get_shingles(right))
                    if 100 * overlap >= self.percent * (
                        len(get_shingles(left)) + len(get_shingles(right)) - overlap
                    ):
                        parents[max_root] = min_root
        edges = np.array(list(parents.items()), np.int64).reshape(-1, 2)
        return pa.table({"doc_id": edges[:, 0], "component_id": edges[:, 1]})
