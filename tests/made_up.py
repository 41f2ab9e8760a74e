"""Synthetic input tables for tests, with the data quality issues found in real store lists."""

from __future__ import annotations

import math
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from placelink.queries.inputs import TABLES
from tests.support import day, offset_latitude

_STORE_TYPES = ("Boulangerie", "Cave", "Épicerie", "Fleurs", "Tabac", "")
_SYLLABLES = [consonant + vowel for consonant in "bcdfglmnprstvz" for vowel in "aeiou"]
_EDGE_CASE_NAMES = (
    None,
    "",
    "   ",
    "!!!",
    "SARL",
    "Магазин",
    "AB",
    "Tab\tand\nbreak",
    "Une longue note " * 100,
)
_EDGE_CASE_POSITIONS = (
    (None, 2.0),
    (0.0, 0.0),
    (math.nan, 2.0),
    (48.0, math.inf),
    (91.0, 2.0),
)


def write_inputs(output_dir: Path, num_stores: int = 800) -> None:
    """Write two source tables of the same stores, ten per street, with review labels for true and neighbouring pairs."""
    rng = Random(7)
    rows_by_table = {name: [] for name in TABLES}
    for store_id in range(num_stores):
        name = f"{rng.choice(_STORE_TYPES)} {''.join(rng.choices(_SYLLABLES, k=6)).title()}"
        latitude = offset_latitude(44 + store_id // 10 * 0.05, store_id % 10 * 25)
        longitude = 3.0001
        name_variant = rng.choice(
            [name, name, name.upper(), f"SARL {name}", name[:-1], f"{name}s"]
        )
        rows_by_table["gi_stores"] += _generate_store_rows(
            rng, store_id, name, latitude, longitude
        )
        rows_by_table["th_stores"] += _generate_store_rows(
            rng,
            store_id,
            name_variant,
            offset_latitude(latitude, rng.expovariate(1 / 40)),
            longitude,
        )
        for candidate_id in (store_id, store_id ^ 1):
            is_match = None if rng.random() < 0.03 else candidate_id == store_id
            rows_by_table["match_reviews"].append(
                (
                    len(rows_by_table["match_reviews"]),
                    store_id,
                    candidate_id,
                    is_match,
                    day(1),
                )
            )
    previous_run = (
        "stores_unified",
        "staging",
        "retail_main",
        day(1).replace(tzinfo=None),
        None,
        None,
        None,
    )
    rows_by_table["transformation_logs"] = [
        (*previous_run, "dev", "earlier", "FAILED", "NULL", None, day(1))
    ] * 2

    for name, schema in TABLES.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in rows_by_table[name]
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )


def _generate_store_rows(
    rng: Random, store_id: int, name: str, latitude: float, longitude: float
) -> list[tuple]:
    """Generate a store's row for one source, occasionally injecting edge-case values or a duplicate."""
    row = (
        None if rng.random() < 0.01 else store_id,
        rng.choice(_EDGE_CASE_NAMES) if rng.random() < 0.04 else name,
        *(
            rng.choice(_EDGE_CASE_POSITIONS)
            if rng.random() < 0.06
            else (latitude, longitude)
        ),
        None if rng.random() < 0.02 else day(rng.randint(1, 30), rng.randrange(24)),
    )
    return [row] * (2 if rng.random() < 0.05 else 1)
