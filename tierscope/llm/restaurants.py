"""Gibbs sampling for one shard of a hierarchical Pitman-Yor Chinese restaurant process.

Each context has a restaurant, whose parent is the restaurant of the same context without its oldest word.
A cell is a (restaurant, word) pair. Each token is a customer in the cell of its n-gram, and each table
is in turn a customer in the parent cell. Predictions depend only on the customer and table counts per
cell, so a customer's state is a single flag: whether it opened its table or joined one (the table
indicators of Chen, Du and Buntine, 2011). Each shard resamples its own customers and treats other
shards' counts for the same cells and restaurants as fixed until the next synchronization.

In real text most cells have at most one customer, and so only one possible seating. Sampling runs on
the remaining (live) cells and their restaurants; the full set of cells is needed again only for prediction.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Cells are sorted by depth, then by parent. `parent_step` is the delta-encoded parent index.
CELL = np.dtype(
    [("depth", "i1"), ("parent_step", "i4"), ("restaurant", "i4"), ("tokens", "i4")]
)
# A sweep resamples each cell's customers in this many batches, updating the counts between batches.
_TURNS = 3
_EXACT_CUSTOMERS = 128
# Cells per prediction batch, chosen so that the arrays fit in the CPU cache.
_CACHED_CELLS = 2**14


@dataclass(frozen=True)
class Prior:
    """Pitman-Yor discount and strength for contexts of 0, 1, 2, ... words. The default is a trigram model."""

    discounts: tuple[float, ...] = (0.6, 0.85, 0.85)
    strengths: tuple[float, ...] = (100.0, 10.0, 1.0)

    def __post_init__(self) -> None:
        if len(self.discounts) != len(self.strengths) or self.order < 2:
            raise ValueError(
                "A prior needs a discount and a strength for each of at least two depths"
            )
        if (
            not all(0 < discount < 1 for discount in self.discounts)
            or min(self.strengths) <= 0
        ):
            raise ValueError(
                "Discounts lie between 0 and 1, and strengths are positive"
            )

    @property
    def order(self) -> int:
        return len(self.discounts)


class StirlingRatio:
    """Compute S(c, t - 1) / S(c, t), where S sums the weights of all ways to seat c customers at t tables.

    Small cells use the exact recurrence for these generalized Stirling numbers. Large cells use a
    saddle-point approximation, in which the probability that a customer sits alone depends only on t / c.
    """

    def __init__(self, discount: float):
        self._discount = discount
        self._exact = np.zeros((_EXACT_CUSTOMERS + 1, _EXACT_CUSTOMERS + 1))
        weights = np.zeros(_EXACT_CUSTOMERS + 1)
        weights[1] = 1
        for n_seated in range(1, _EXACT_CUSTOMERS):
            tables = np.arange(1, n_seated + 2)
            weights[tables] = (
                weights[tables - 1] + (n_seated - discount * tables) * weights[tables]
            )
            self._exact[n_seated + 1, tables] = weights[tables - 1] / weights[tables]
        singleton_prob = np.linspace(0, 1, 512, endpoint=False)
        tilt = singleton_prob ** (1 / (1 - discount))
        self._table_share = np.append(
            singleton_prob * (1 - tilt**discount) / (discount * (1 - tilt)), 1
        )
        self._alone = np.append(singleton_prob, 1)

    def __call__(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        ratio = self._exact.take(
            customers * (_EXACT_CUSTOMERS + 1) + tables, mode="clip"
        )
        large_idx = np.flatnonzero(customers > _EXACT_CUSTOMERS)
        customers = customers[large_idx]
        tables = tables[large_idx]
        singleton_prob = np.interp(
            (tables - 1) / customers, self._table_share, self._alone
        )
        ratio[large_idx] = (
            singleton_prob
            / (1 - singleton_prob)
            * (customers - self._discount * tables)
        )
        return ratio


def _sample_binomial(
    rng: np.random.Generator, trials: np.ndarray, probs: np.ndarray
) -> np.ndarray:
    """Draw binomial samples. Most have a single trial, for which comparing a uniform draw is far cheaper."""
    samples = (rng.random(len(trials)) < probs).astype(np.int64)
    multi_trial_idx = np.flatnonzero(trials > 1)
    samples[multi_trial_idx] = rng.binomial(
        trials[multi_trial_idx], probs[multi_trial_idx]
    )
    return samples


def build_cell_records(
    depth: np.ndarray, parent: np.ndarray, restaurant: np.ndarray, tokens: np.ndarray
) -> np.ndarray:
    cells = np.empty(len(depth), CELL)
    cells["depth"], cells["restaurant"], cells["tokens"] = depth, restaurant, tokens
    cells["parent_step"][:1], cells["parent_step"][1:] = parent[:1], np.diff(parent)
    return cells


def extract_live_nodes(
    depth: np.ndarray,
    parent: np.ndarray,
    restaurant: np.ndarray,
    subtree_tokens: np.ndarray,
    shared: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the live node mask, the reindexed live cells, and the singleton count of each live restaurant.

    `subtree_tokens` counts the tokens in each cell and its descendants. The `shared` nodes, which include
    the parent of any shared cell and all root cells, are always live. A singleton (the only customer of a
    pruned cell) counts as a token of its parent cell.
    """
    is_live = np.append(subtree_tokens > 1, np.zeros(restaurant.max() + 1, bool))
    is_live[shared] = True
    is_live_cell, is_live_restaurant = np.split(is_live, [len(subtree_tokens)])
    live_idx = np.flatnonzero(is_live_cell)
    is_live_restaurant[restaurant[live_idx]] = True
    singleton_counts = np.bincount(restaurant, (subtree_tokens > 0) & ~is_live_cell)[
        is_live_restaurant
    ]

    depth = depth[live_idx]
    subtree_tokens = subtree_tokens[live_idx]
    parent = np.searchsorted(live_idx, parent[live_idx])
    restaurant = np.cumsum(is_live_restaurant, dtype=np.int32)[restaurant[live_idx]] - 1
    tokens = subtree_tokens - np.bincount(
        parent, subtree_tokens * (depth > 0), len(live_idx)
    )
    return (
        is_live,
        build_cell_records(depth, parent, restaurant, tokens),
        singleton_counts.astype(np.int32),
    )


def _depths(cells: np.ndarray) -> list[slice]:
    boundaries = np.searchsorted(
        cells["depth"], np.arange(cells["depth"][-1] + 2, dtype=np.int8)
    )
    return [slice(start, stop) for start, stop in zip(boundaries, boundaries[1:])]


class Seating:
    """Customer and table counts for every live node of a shard: cells first, then restaurants.

    If `tables` is omitted, all customers of a cell start at one table. `lone` gives each restaurant's
    number of singletons: additional customers in pruned cells, each with its own table.
    """

    def __init__(
        self,
        cells: np.ndarray,
        tables: np.ndarray | None = None,
        lone: np.ndarray | None = None,
    ):
        self.depths = _depths(cells)
        self.parent = np.cumsum(cells["parent_step"])
        self.restaurant = cells["restaurant"].astype(np.int64) + len(cells)
        lone = (
            np.zeros(cells["restaurant"].max() + 1, np.int64) if lone is None else lone
        )
        self.customers = np.concatenate([cells["tokens"], lone], dtype=np.int64)
        self.tables = self.customers.copy()
        for level in reversed(self.depths):
            self.tables[level] = (
                self.customers[level] > 0 if tables is None else tables[level]
            )
            if level.start:
                np.add.at(self.customers, self.parent[level], self.tables[level])
        for counts in (self.customers, self.tables):
            np.add.at(counts, self.restaurant, counts[: len(cells)].copy())


class Sampler:
    """Resample a shard's own customers in place, given the cross-shard `totals` for its `shared` nodes.

    Every cell's first customer always has a table, and belongs to the shard that `totals` marks as `first`.
    `base_prob` is the probability of a word under the root restaurant's uniform base distribution.
    """

    def __init__(
        self,
        seating: Seating,
        shared: np.ndarray,
        totals: np.ndarray,
        prior: Prior,
        base_prob: float,
    ):
        self._depths = seating.depths
        self._parent = seating.parent
        self._restaurant = seating.restaurant
        self._prior, self._base = prior, base_prob
        self._ratios = [StirlingRatio(discount) for discount in prior.discounts]
        self._customers = seating.customers
        self._tables = seating.tables
        self._shared = shared
        self._elsewhere = (
            totals["customers"] - self._customers[shared],
            totals["tables"] - self._tables[shared],
        )
        self._fixed_customers, self._fixed_tables = np.minimum(
            self._tables, 1
        ), np.minimum(self._tables, 1)
        self._fixed_customers[shared], self._fixed_tables[shared] = (
            n + totals["first"] for n in self._elsewhere
        )
        self._customers[shared], self._tables[shared] = (
            totals["customers"],
            totals["tables"],
        )

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """End sampling: subtract other shards' counts from the seating and return the local customers and tables."""
        self._customers[self._shared] -= self._elsewhere[0]
        self._tables[self._shared] -= self._elsewhere[1]
        return self._customers, self._tables

    def sweep(self, rng: np.random.Generator) -> None:
        """Run one Gibbs sweep from the longest contexts to the root, with as many draws as movable customers."""
        for depth, level in reversed(list(enumerate(self._depths))):
            cells = level.start + np.flatnonzero(
                self._customers[level] > self._fixed_customers[level]
            )
            movable = self._customers[cells] - self._fixed_customers[cells]
            for batch in range(_TURNS):
                idx = np.flatnonzero(movable + batch >= _TURNS)
                self._reseat(
                    depth,
                    cells[idx],
                    movable[idx],
                    (movable[idx] + batch) // _TURNS,
                    rng,
                )

    def _reseat(
        self,
        depth: int,
        cells: np.ndarray,
        movable: np.ndarray,
        batch_sizes: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        openers = self._tables[cells] - self._fixed_tables[cells]
        batch_openers = (rng.random(len(cells)) * movable < openers).astype(np.int64)
        idx = np.flatnonzero(batch_sizes > 1)
        batch_openers[idx] = rng.hypergeometric(
            openers[idx], movable[idx] - openers[idx], batch_sizes[idx]
        )

        delta = np.zeros(len(cells), np.int64)
        batch_joiners = batch_sizes - batch_openers
        idx = np.flatnonzero(batch_joiners > 0)
        delta[idx] = _sample_binomial(
            rng, batch_joiners[idx], self._chance_to_open(depth, cells[idx], 0)
        )
        idx = np.flatnonzero(batch_openers > 0)
        # A table can be removed only if it did not itself open a table in the parent restaurant.
        removable_prob = (
            self._share_of_joiners(self._parent[cells[idx]])
            if depth
            else np.ones(len(idx))
        )
        idx = idx[removable_prob > 0]
        removable_prob = removable_prob[removable_prob > 0]
        close_prob = removable_prob * (1 - self._chance_to_open(depth, cells[idx], 1))
        delta[idx] -= _sample_binomial(rng, batch_openers[idx], close_prob)
        idx = np.flatnonzero(delta != 0)
        self._add_tables(depth, cells[idx], delta[idx])

    def _share_of_joiners(self, cells: np.ndarray) -> np.ndarray:
        movable = self._customers[cells] - self._fixed_customers[cells]
        return (movable - self._tables[cells] + self._fixed_tables[cells]) / np.maximum(
            movable, 1
        )

    def _chance_to_open(
        self, depth: int, cells: np.ndarray, indicator: int
    ) -> np.ndarray:
        """Return the probability that a customer opens a table, conditioned on all other assignments.

        `indicator` is the customer's current table indicator (0 or 1).
        """
        discounts = self._prior.discounts
        strengths = self._prior.strengths
        customers = self._customers[cells]
        tables = self._tables[cells] - indicator
        join_weight = (
            self._ratios[depth](customers, tables + 1) * (customers - tables) / tables
        )
        open_weight = strengths[depth] + discounts[depth] * (
            self._tables[self._restaurant[cells]] - indicator
        )
        if depth == 0:
            open_weight *= self._base
        else:
            parents = self._parent[cells]
            customers = self._customers[parents] - indicator
            tables = self._tables[parents]
            open_weight *= (
                customers
                - discounts[depth - 1] * tables
                + self._ratios[depth - 1](customers, tables)
            )
            open_weight *= (customers - tables + 1) / customers
            open_weight /= (
                strengths[depth - 1]
                + self._customers[self._restaurant[parents]]
                - indicator
            )
        return open_weight / (open_weight + join_weight)

    def _add_tables(self, depth: int, cells: np.ndarray, delta: np.ndarray) -> None:
        self._tables[cells] += delta
        np.add.at(self._tables, self._restaurant[cells], delta)
        if depth == 0 or len(cells) == 0:
            return
        parents = self._parent[cells]
        np.add.at(self._customers, parents, delta)
        np.add.at(self._customers, self._restaurant[parents], delta)
        # Sibling cells that removed tables in the same batch may have left an empty table in their parent.
        slack = self._customers[parents] - self._fixed_customers[parents]
        slack -= self._tables[parents] - self._fixed_tables[parents]
        deficit_parents, first_idx = np.unique(parents[slack < 0], return_index=True)
        self._add_tables(depth - 1, deficit_parents, slack[slack < 0][first_idx])


class Predictor:
    """Compute predictive probabilities over all cells of a shard.

    `tokens` is 1 for each cell that has a customer. Counts for the live nodes come from a `Seating`.
    """

    def __init__(
        self, cells: np.ndarray, is_live: np.ndarray, prior: Prior, base_prob: float
    ):
        self._depths = _depths(cells)
        self._parent = np.cumsum(cells["parent_step"])
        self._live = np.flatnonzero(is_live)
        self._prior = prior
        self._base = base_prob
        self._restaurant = cells["restaurant"].astype(np.int64)
        occupied = cells["tokens"].astype(float)
        self._customers = np.append(occupied, np.bincount(self._restaurant, occupied))
        self._tables = self._customers.copy()
        self._restaurant += len(cells)

    def dishes(self) -> np.ndarray:
        """Return the root cell of the same word for each highest-order cell."""
        cells = self._parent[self._depths[-1]]
        for _ in self._depths[2:]:
            cells = self._parent.take(cells)
        return cells

    def predict(self, seating: Seating) -> np.ndarray:
        """Return the predictive probability P(word | context) for each highest-order cell."""
        self._customers[self._live], self._tables[self._live] = (
            seating.customers,
            seating.tables,
        )
        probs = np.empty(len(self._parent))
        for level, discount, strength in zip(
            self._depths, self._prior.discounts, self._prior.strengths
        ):
            for start in range(level.start, level.stop, _CACHED_CELLS):
                cells = slice(start, min(start + _CACHED_CELLS, level.stop))
                restaurant = self._restaurant[cells]
                batch_probs = probs[cells]
                np.multiply(self._tables.take(restaurant), discount, out=batch_probs)
                batch_probs += strength
                batch_probs *= (
                    probs.take(self._parent[cells]) if level.start else self._base
                )
                # So far this is the weight of a new table for the word; add the weight of its existing tables.
                batch_probs += self._customers[cells]
                batch_probs -= discount * self._tables[cells]
                batch_probs /= strength + self._customers.take(restaurant)
        return probs[self._depths[-1]]
