"""A single island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing is an array of each item's bin id. Bin ids are contiguous and start at 0.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np

POPULATION_SIZE = 4
MAX_INJECTED_BINS = 6
BINS_EMPTIED_PER_MUTATION = 3
MUTATION_RATE = 0.3
UNPLACED = -1


class Island:
    """Evolves packings of items with the given ``lengths``. Results are deterministic for a given seed."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: list[int]) -> None:
        self.lengths = lengths
        self.capacity = capacity
        self.random = np.random.default_rng(seed)

    def found(self) -> list[np.ndarray]:
        """Create the initial population. It includes best-fit decreasing, so no result is worse than that baseline."""
        return [
            self.best_fit(np.full(len(self.lengths), UNPLACED, np.int32)),
            self._fill_exactly(),
        ]

    def evolve(
        self, population: list[np.ndarray], num_offspring: int
    ) -> list[np.ndarray]:
        """Generate ``num_offspring`` children and return the fittest packings, best first."""
        packings_by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(num_offspring):
            parents = list(packings_by_cost.values())
            recipient_idx, donor_idx = self.random.permutation(len(parents))[[0, -1]]
            child = self.cross(parents[recipient_idx], parents[donor_idx])
            if recipient_idx == donor_idx or self.random.random() < MUTATION_RATE:
                child = self.mutate(child)
            packings_by_cost[self.cost(child)] = child
            packings_by_cost = {
                cost: packings_by_cost[cost]
                for cost in sorted(packings_by_cost)[:POPULATION_SIZE]
            }
        return [packings_by_cost[cost] for cost in sorted(packings_by_cost)]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a sort key that prefers fewer bins, then uneven loads, as a nearly empty bin is easier to remove."""
        loads = self._fills(packing)
        return len(loads), -int(loads @ loads)

    def cross(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Perform crossover by injecting whole donor bins that are fuller than the recipient bins holding their items.

        Recipient bins that now contain duplicates are removed, and their other items are reinserted with best fit.
        """
        recipient_loads = self._fills(recipient)
        donor_loads = self._fills(donor)
        gains = np.bincount(
            donor, np.maximum(donor_loads[donor] - recipient_loads[recipient], 0)
        )
        well_filled = donor_loads >= donor_loads.mean()
        injected = self._draw(
            gains * well_filled, self.random.integers(MAX_INJECTED_BINS) + 1
        )[donor]
        removed = np.bincount(recipient[injected], minlength=len(recipient_loads)) > 0
        return self.best_fit(
            np.where(
                injected,
                donor + len(recipient_loads),
                np.where(removed[recipient], UNPLACED, recipient),
            )
        )

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Empty a few random bins, weighted by free space, and reinsert their items with best fit."""
        emptied = self._draw(
            self.capacity - self._fills(packing), BINS_EMPTIED_PER_MUTATION
        )
        return self.best_fit(np.where(emptied[packing], UNPLACED, packing))

    def best_fit(self, packing: np.ndarray) -> np.ndarray:
        """Assign each unplaced item, longest first, to the fullest bin it fits in, or to a new bin."""
        is_placed = packing != UNPLACED
        unplaced = np.flatnonzero(~is_placed)
        unplaced = unplaced[np.argsort(-self.lengths[unplaced], kind="stable")]
        free_space = self.capacity - np.bincount(
            packing[is_placed], self.lengths[is_placed]
        ).astype(np.int64)
        open_ids = np.flatnonzero(
            (free_space >= self.lengths[unplaced].min(initial=self.capacity))
            & (free_space < self.capacity)
        )
        open_bins = sorted(zip(free_space[open_ids].tolist(), open_ids.tolist()))
        next_bin_id = len(free_space)
        assignments = []
        for length in self.lengths[unplaced].tolist():
            position = bisect_left(open_bins, (length, 0))
            remaining, bin_id = (
                open_bins.pop(position)
                if position < len(open_bins)
                else (self.capacity, next_bin_id)
            )
            next_bin_id += bin_id == next_bin_id
            assignments.append(bin_id)
            if remaining > length:
                insort(open_bins, (remaining - length, bin_id))
        packing[unplaced] = assignments
        return (np.cumsum(np.bincount(packing) > 0, dtype=np.int32) - 1)[packing]

    def _fill_exactly(self) -> np.ndarray:
        """Build well-filled bins by starting each with the longest remaining item and greedily filling the rest."""
        items_by_length: list[list[int]] = [[] for _ in range(self.capacity + 1)]
        for item, length in enumerate(self.lengths.tolist()):
            items_by_length[length].append(item)
        unplaced_lengths = sorted(self.lengths.tolist())
        packing = np.empty(len(self.lengths), np.int32)
        jitter = self.random.uniform(0.5, 1.0, self.capacity + 1)
        length_weights = np.bincount(self.lengths, minlength=self.capacity + 1) * jitter
        bin_id, free_space = -1, 0
        while unplaced_lengths:
            if free_space < unplaced_lengths[0]:
                bin_id = bin_id + 1
                free_space = self.capacity
                length = unplaced_lengths[-1]
            else:
                length = unplaced_lengths[
                    bisect_left(unplaced_lengths, free_space + 1) - 1
                ]
                if length < free_space >= 2 * unplaced_lengths[0]:
                    pair_weights = (
                        length_weights[free_space : free_space // 2 : -1]
                        * length_weights[: free_space - free_space // 2]
                    )
                    if pair_weights[shorter_length := int(pair_weights.argmax())]:
                        length = free_space - shorter_length
            del unplaced_lengths[bisect_left(unplaced_lengths, length + 1) - 1]
            packing[items_by_length[length].pop()] = bin_id
            length_weights[length] = len(items_by_length[length]) * jitter[length]
            free_space -= length
        return packing

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self.lengths).astype(np.int64)

    def _draw(self, weights: np.ndarray, count: int) -> np.ndarray:
        """Return a mask of up to ``count`` bins, sampled with probability proportional to their weights."""
        cumulative_weights = np.cumsum(weights + 1e-9)
        sampled = np.searchsorted(
            cumulative_weights, self.random.random(count) * cumulative_weights[-1]
        )
        return np.bincount(sampled, minlength=len(weights)) > 0
