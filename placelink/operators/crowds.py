"""Best-match search for dense tiles, run within a single task to avoid materializing every pair as a row."""

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from placelink.functions.geo import EARTH_RADIUS_METERS
from placelink.functions.grid import TOLERANCE_METERS
from placelink.functions.similarity import jaro_winkler, similarity_upper_bounds

# Number of right stores scored per batch. Each batch's results are used to prune the remaining candidates.
_STEP_COLUMNS = 32

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class DenseMatchSearch:
    """In-memory match search, configured with scoring rules, right-side tie-break columns and an output schema.

    Names are compared only if their similarity upper bound allows the pair to beat the current best match.
    Distances may differ from Spark's by floating-point error, so pairs within that tolerance of the
    best match are also returned for Spark to score and rank.
    """

    tiers: Sequence[tuple[float, float, int | None]]
    fallback_percent: int
    threshold: float
    tie_breaks: Sequence[str]
    schema: pa.Schema

    def contenders(self, left: pa.Table, right: pa.Table) -> pa.Table:
        """Return a few candidate pairs per left store, including its best accepted match."""
        left = left.filter(left["left_name_cleaned"].is_valid())
        right = right.filter(right["right_name_cleaned"].is_valid())
        right = right.sort_by([(column, "ascending") for column in self.tie_breaks])
        rows, columns = (
            self._search(left, right) if left and right else np.empty((2, 0), int)
        )
        left, right = left.take(rows), right.take(columns)
        pairs = {
            name: left[name] if name in left.column_names else right[name]
            for name in self.schema.names
        }
        return pa.table(pairs).cast(self.schema)

    def _search(self, left: pa.Table, right: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        names = (
            left["left_name_cleaned"].combine_chunks(),
            right["right_name_cleaned"].combine_chunks(),
        )
        name_codes = pa.concat_arrays(names).dictionary_encode().indices.to_numpy()
        names_equal = name_codes[: len(left), None] == name_codes[len(left) :]
        left_vectors = _unit_vectors(left, "left")
        right_vectors = _unit_vectors(right, "right")
        chords = np.sqrt(
            sum((a[:, None] - b) ** 2 for a, b in zip(left_vectors, right_vectors))
        )
        meters = 2 * EARTH_RADIUS_METERS * np.arcsin(np.minimum(chords / 2, 1))
        best_matches = _BestMatches(
            meters,
            np.unique(right_vectors, axis=1, return_inverse=True)[1],
            self.threshold,
        )

        upper_bounds = np.fmax.reduce(
            self._offers(
                names_equal, similarity_upper_bounds(*names), meters - TOLERANCE_METERS
            )
        )
        for batch in np.array_split(
            np.arange(len(right)), range(1, len(right), _STEP_COLUMNS)
        ):
            rows, offsets = np.nonzero(
                best_matches.could_be_beaten(upper_bounds, batch)
            )
            pairs = rows, batch[offsets]
            similarity = jaro_winkler(
                names[0].take(rows), names[1].take(batch[offsets])
            ).to_numpy()
            scores = [
                self._score(
                    names_equal[pairs],
                    similarity,
                    meters[pairs] + sign * TOLERANCE_METERS,
                )
                for sign in (-1, 1)
            ]
            upper_bounds[pairs] = np.maximum(*scores)
            best_matches.challenge(*pairs, np.minimum(*scores))
        return np.nonzero(
            best_matches.could_be_beaten(upper_bounds, np.arange(len(right)))
        )

    def _offers(
        self, names_equal: np.ndarray, similarity: np.ndarray, meters: np.ndarray
    ) -> list[np.ndarray]:
        """Return one score array per tier (NaN where a pair does not qualify), followed by the fallback scores."""
        tier_scores = [
            np.where(
                (names_equal if min_similarity is None else similarity > min_similarity)
                & (meters < max_meters),
                score,
                np.nan,
            )
            for score, max_meters, min_similarity in self.tiers
        ]
        return [*tier_scores, similarity * self.fallback_percent / 100]

    def _score(
        self, names_equal: np.ndarray, similarity: np.ndarray, meters: np.ndarray
    ) -> np.ndarray:
        tier_scores = self._offers(names_equal, similarity, meters)
        return np.select([~np.isnan(scores) for scores in tier_scores], tier_scores)


class _BestMatches:
    """Tracks the current best match for each left store. Right stores are indexed in tie-break order."""

    def __init__(
        self, meters: np.ndarray, location_ids: np.ndarray, threshold: float
    ) -> None:
        self._all_meters = meters
        self._spots = location_ids
        self._score = np.full(len(meters), float(threshold))
        self._meters = np.full(len(meters), -np.inf)
        self._column = np.zeros(len(meters), int)

    def could_be_beaten(
        self, upper_bounds: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        """Return a mask of pairs in ``columns`` that are the best match, or could be at their score upper bound."""
        best_score = self._score[:, None]
        best_meters = self._meters[:, None]
        best_column = self._column[:, None]
        loses_tie = (self._spots[columns] == self._spots[best_column]) & (
            columns > best_column
        )
        is_as_near = (
            self._all_meters[:, columns] <= best_meters + TOLERANCE_METERS
        ) & ~loses_tie
        return (upper_bounds[:, columns] > best_score) | (
            upper_bounds[:, columns] == best_score
        ) & is_as_near

    def challenge(
        self, rows: np.ndarray, columns: np.ndarray, scores: np.ndarray
    ) -> None:
        """Update each left store's best match if a newly scored pair improves on it."""
        meters = self._all_meters[rows, columns]
        ranked = np.lexsort((columns, meters, -scores, rows))
        is_better = (scores > self._score[rows]) | (scores == self._score[rows]) & (
            meters < self._meters[rows]
        )
        best = ranked[np.unique(rows[ranked], return_index=True)[1]]
        best = best[is_better[best]]
        self._score[rows[best]], self._meters[rows[best]] = scores[best], meters[best]
        self._column[rows[best]] = columns[best]


def _unit_vectors(stores: pa.Table, side: str) -> np.ndarray:
    """Return each store's x, y and z coordinates on the unit sphere."""
    latitude = np.radians(stores[f"{side}_latitude"])
    longitude = np.radians(stores[f"{side}_longitude"])
    return np.array(
        [
            np.cos(latitude) * np.cos(longitude),
            np.cos(latitude) * np.sin(longitude),
            np.sin(latitude),
        ]
    )
