"""Mix possibly overlapping sources to target weights by upsampling and downsampling whole documents.

Documents are aggregated by pattern, the set of sources they belong to. A min-cost flow determines how many
words each pattern contributes, and a seeded hash order determines which documents are sampled. The plan
has one row per pattern, so applying it does not shuffle any text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placelink.llm.documents import pack_columns, unpack_columns
from placelink.llm.flow import Pattern, Source, allocate_capped_targets, min_cost_flow
from placelink.runtime import create_local_dataframe, materialize

MAX_REPEATS = 3

# The flow network has one node per pattern and is solved on the driver, so inputs with more patterns are rejected.
MAX_PATTERNS = 100_000

# Each pattern's cutoff on the 63-bit sampling hash is found a few bits at a time.
# These are the numbers of unresolved bits at the start and after each pass.
_OPEN_BITS = (63, 53, 43, 33, 0)

# Source weights, or a function that computes them from the sources sorted by code point, null last.
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]


@dataclass(frozen=True)
class Mixture:
    """A sampling plan that determines how many copies of each document a mixture contains.

    ``sources`` lists each ``source`` with its ``source_size``, its ``target`` and the words ``routed`` to it.
    ``routed`` falls short only when overlapping sources need more words than their documents can supply.
    """

    sources: DataFrame
    cuts: DataFrame
    pattern: Column
    draw: Column

    def with_copies(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``copies`` column on every row."""
        return unpack_columns(self._counted(docs), copies=F.col("copies"))

    def select(self, docs: DataFrame) -> DataFrame:
        """Return the resampled dataset: one row per planned copy, with all columns unchanged."""
        return unpack_columns(
            self._counted(docs).select(
                "row", F.explode(F.array_repeat(F.lit(0), "copies"))
            )
        )

    def _counted(self, docs: DataFrame) -> DataFrame:
        rows = pack_columns(docs, pattern=self.pattern, draw=self.draw).join(
            F.broadcast(self.cuts), "pattern"
        )
        return rows.selectExpr(
            "row", "passes + int(draw < cut OR draw <=> filler) AS copies"
        )


def plan_mixture(
    docs: DataFrame,
    weights: Weights,
    size: Column,
    sources: Column,
    id_column: str = "doc_id",
    budget_share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of ``budget_share`` times the total ``size``; ``sources`` is an array of each document's sources.

    Targets are proportional to the weights, capped at ``max_repeats`` times a source's size, and no document
    is sampled more than ``max_repeats`` times. Each pattern deviates from its allocated word count by at most
    half a document. The plan is deterministic.

    Null is treated as a regular source, sources without a weight get no allocation, and documents without
    sources are excluded. A null or negative size counts as 0. Rows with the same id, including null, are
    sampled together. Empty input returns an empty plan.
    """
    spark = docs.sparkSession
    pattern = F.array_sort(
        F.array_distinct(F.coalesce(sources.cast("array<string>"), F.array()))
    )
    sampling_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_column), 1)
    word_count = F.greatest(size.cast("long"), F.lit(0))
    doc_sizes = materialize(
        docs.select(
            pattern.alias("pattern"),
            sampling_hash.alias("draw"),
            word_count.alias("size"),
        )
    )

    pattern_sizes = _pattern_sizes(doc_sizes)
    source_sizes = Counter()
    for members, pattern_size in pattern_sizes.items():
        source_sizes.update(dict.fromkeys(members, pattern_size))
    if callable(weights):
        weights = weights(sorted(source_sizes, key=_nulls_last_key))
    caps = {
        source: max_repeats * source_size
        for source, source_size in source_sizes.items()
    }
    targets = allocate_capped_targets(
        Fraction(budget_share) * sum(pattern_sizes.values()), weights, caps
    )
    flow = min_cost_flow(
        pattern_sizes,
        {source: round(target) for source, target in targets.items()},
        max_repeats,
    )

    outflow = Counter()
    for source_flow in flow.values():
        outflow.update(source_flow)
    allocations = [
        (members, *divmod(outflow[members], pattern_size or 1))
        for members, pattern_size in pattern_sizes.items()
    ]
    summary = [
        (source, source_sizes[source], float(targets[source]), flow[source].total())
        for source in targets
    ]
    return Mixture(
        sources=create_local_dataframe(
            spark,
            summary,
            "source string, source_size long, target double, routed long",
        ),
        cuts=_compute_sampling_cutoffs(
            doc_sizes,
            create_local_dataframe(
                spark, allocations, "pattern array<string>, passes int, wanted long"
            ),
        ),
        pattern=pattern,
        draw=sampling_hash,
    )


def _nulls_last_key(source: Source) -> tuple[bool, str]:
    return source is None, source or ""


def _pattern_sizes(doc_sizes: DataFrame) -> dict[Pattern, int]:
    totals = doc_sizes.groupBy("pattern").sum("size").take(MAX_PATTERNS + 1)
    if len(totals) > MAX_PATTERNS:
        raise ValueError(
            f"The documents belong to more than {MAX_PATTERNS} different sets of sources"
        )
    return {
        tuple(members): size
        for members, size in sorted(
            totals, key=lambda row: [*map(_nulls_last_key, row.pattern)]
        )
    }


def _compute_sampling_cutoffs(
    doc_sizes: DataFrame, allocations: DataFrame
) -> DataFrame:
    """Compute each pattern's hash cutoff for sampling the ``wanted`` words that remain after its full ``passes``.

    The sample is every document with ``draw`` below ``cut``, plus at most one later ``filler`` that best covers
    the shortfall. Each iteration sums sizes by a longer hash prefix, so no task has to sort an entire source.
    """
    cutoffs = allocations.filter("wanted > 0").selectExpr(
        "pattern", "wanted", "0L AS cut"
    )
    for prev_shift, shift in pairwise(_OPEN_BITS):
        prefix_matches = doc_sizes.join(F.broadcast(cutoffs), "pattern").filter(
            f"draw >> {prev_shift} = cut >> {prev_shift}"
        )
        hash_ranges = prefix_matches.groupBy(
            "pattern", "wanted", F.expr(f"draw >> {shift} << {shift} AS cut")
        )
        cumulative_size = F.sum("size").over(
            Window.partitionBy("pattern").orderBy("cut")
        )
        cutoffs = (
            hash_ranges.agg(F.sum("size").alias("size"))
            .withColumn("wanted", F.col("wanted") - cumulative_size + F.col("size"))
            .filter("wanted >= 0 AND wanted < size")
            .drop("size")
        )
    filler_candidates = doc_sizes.join(F.broadcast(cutoffs), "pattern").filter(
        "draw >= cut"
    )
    filler_candidates = filler_candidates.groupBy(
        "pattern", "wanted", "cut", "draw"
    ).agg(F.sum("size").alias("size"))
    filler_sql = "min(if(abs(size - wanted) < wanted, struct(abs(size - wanted) AS miss, draw), NULL)).draw AS filler"
    cutoffs = filler_candidates.groupBy("pattern", "cut").agg(F.expr(filler_sql))
    return materialize(
        allocations.drop("wanted").join(cutoffs, "pattern", "left").fillna(0, "cut")
    )
