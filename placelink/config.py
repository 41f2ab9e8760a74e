"""Matching configuration and the labels used in the stored tables."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

GI, TH = "GI", "TH"
SOURCES = (GI, TH)

MATCHED = "MATCHED"
GI_ONLY = "GI_ONLY"
TH_ONLY = "TH_ONLY"
RECORD_STATUSES = (MATCHED, GI_ONLY, TH_ONLY)

# Sentinel store name that a source sends to request a deletion.
DELETION_MARKER = "TO DELETE"

# French legal forms, articles and prepositions, which do not help identify a store.
STOP_WORDS = tuple(
    "SAS SARL SA EURL SNC SASU EI EARL GIE SCI SCP SEL SELARL LE LA LES DU DE DES AU AUX CHEZ".split()
)


@dataclass(frozen=True)
class ScoreTier:
    """The score assigned to pairs that are strictly closer than ``max_meters`` and have matching names.

    Names match if their similarity is strictly above ``min_similarity``. If that is
    ``None``, the cleaned names must be equal.
    """

    score: float
    max_meters: float
    min_similarity: int | None = None


@dataclass(frozen=True)
class MatchConfig:
    """Settings that determine whether two records refer to the same store.

    Attributes:
        stop_words: Words removed from names before comparison.
        tiers: Score tiers in order of precedence; the first matching tier applies.
        fallback_percent: Percentage of the name similarity used as the score when no tier applies.
        threshold: A pair is a match if it scores strictly above this value.
        across_cells: Whether stores in different geohash cells can match.
        search_meters: Radius in which the diagnostics search for an unmatched store's candidates.
        candidates_per_store: Number of nearest candidates shown in the diagnostics.
    """

    stop_words: tuple[str, ...] = STOP_WORDS
    tiers: tuple[ScoreTier, ...] = (
        ScoreTier(score=100, max_meters=50),
        ScoreTier(score=95, max_meters=100, min_similarity=90),
        ScoreTier(score=85, max_meters=150, min_similarity=80),
    )
    fallback_percent: int = 60
    threshold: float = 80
    across_cells: bool = False
    search_meters: float = 5000
    candidates_per_store: int = 3

    def __post_init__(self) -> None:
        if self.search_meters <= 0 or self.candidates_per_store < 1:
            raise ValueError("search_meters and candidates_per_store must be positive")
        if self.threshold < 0:
            raise ValueError("threshold must not be negative")
        if self.across_cells and math.isinf(self.reach_meters(self.threshold)):
            raise ValueError(
                "matching across cells needs a threshold that the name alone cannot pass"
            )

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> MatchConfig:
        """Build a config from a mapping such as parsed JSON, using defaults for missing keys."""
        stop_words = tuple(settings.get("stop_words", STOP_WORDS))
        tiers = (
            tuple(ScoreTier(**tier) for tier in settings["tiers"])
            if "tiers" in settings
            else cls.tiers
        )
        return cls(**{**settings, "stop_words": stop_words, "tiers": tiers})

    def digest(self, *inputs: object) -> str:
        """Return a short hash of this config and the given inputs."""
        return hashlib.sha256(repr((self, *inputs)).encode()).hexdigest()[:12]

    def reach_meters(self, score: float) -> float:
        """Return the distance at or beyond which no pair can exceed ``score``, or infinity if unbounded."""
        if self.fallback_percent > score:
            return math.inf
        return max(
            (tier.max_meters for tier in self.tiers if tier.score > score), default=0
        )

    def least_similarity(self) -> int | None:
        """Return a lower bound on the name similarity of a match, or ``None`` if only equal names can match."""
        passing_tiers = (tier for tier in self.tiers if tier.score > self.threshold)
        bounds = [
            tier.min_similarity + 1
            for tier in passing_tiers
            if tier.min_similarity is not None
        ]
        if self.fallback_percent > self.threshold:
            bounds.append(math.floor(100 * self.threshold / self.fallback_percent))
        return min(100, *bounds) if bounds else None

    def stricter_rules(self) -> list[MatchConfig]:
        """Return copies with the threshold raised to each higher score except the highest, strictest first."""
        scores = sorted(
            {self.fallback_percent, *(tier.score for tier in self.tiers)}, reverse=True
        )
        return [
            replace(self, threshold=score)
            for score in scores[1:]
            if score > self.threshold
        ]


DEFAULT_CONFIG = MatchConfig()
