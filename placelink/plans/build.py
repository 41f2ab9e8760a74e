"""Entry points for building a whole warehouse, or a single table in place or in a trial warehouse."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelink.config import DEFAULT_CONFIG, MatchConfig
from placelink.operators.dating import SourceLoadTimes
from placelink.operators.diagnostics import unmatched_diagnostics
from placelink.operators.dimension import (
    matched_stores,
    unify,
    reclean_unmatched_stores,
)
from placelink.operators.pairing import materialize_compact
from placelink.plans.audit import log_run
from placelink.plans.loading import Mode, load_dimension, load_source, load_stores
from placelink.plans.monitoring import check_anomalies, check_tables
from placelink.plans.recovery import refresh_requested
from placelink.plans.views import DIAGNOSTICS_VIEW, MATCHED_VIEW, register_views
from placelink.quality.checks import ERROR, PASS, WARN
from placelink.quality.suites import MONITORED_DIMENSION_COLUMNS
from placelink.runtime import materialize
from placelink.sources.warehouse import DIMENSION, GOLD, PREPARED_TABLES, Run, Warehouse

REFRESHABLE_TABLES = (*PREPARED_TABLES, DIMENSION)
SELECTABLE_TABLES = (DIMENSION, MATCHED_VIEW, DIAGNOSTICS_VIEW)


def build_layers(
    warehouse: Warehouse,
    stores: DataFrame,
    run_at: datetime,
    full_refresh: bool = False,
    config: MatchConfig = DEFAULT_CONFIG,
    keep_history: bool = False,
    by_source_time: bool = False,
) -> DataFrame:
    """Load source-tagged ``stores``, register the views, run all checks and return a per-table report.

    The load is incremental unless ``full_refresh`` or the stored refresh flag is set.
    Failed checks are reported but do not stop the build; ``plans.publishing`` is the quality gate.
    Anomaly checks apply to a day rather than a table, so they are stored but excluded from the report.
    They bucket each row by the date of the run that wrote it, or by its source load date if
    ``by_source_time`` is set. The stored baseline depends on this setting, so keep it fixed per warehouse.
    """
    rebuild = full_refresh or refresh_requested(warehouse, run_at)
    mode = Mode.FULL_REFRESH if rebuild else Mode.INCREMENTAL
    run = load_stores(warehouse, stores, run_at, mode, config, keep_history)
    dimension = warehouse.dimension.read()
    views = register_views(dimension, warehouse.read_prepared(), config)
    # Both the checks and the report read the diagnostics, so materialize them to avoid recomputation.
    views[DIAGNOSTICS_VIEW] = materialize_compact(views[DIAGNOSTICS_VIEW], config)
    check_results = check_tables(warehouse, {DIMENSION: dimension, **views}, run)
    diagnostics = views[DIAGNOSTICS_VIEW]
    if by_source_time:
        load_times = SourceLoadTimes(stores, config)
        dimension = materialize(
            load_times.of_dimension(dimension).select(*MONITORED_DIMENSION_COLUMNS)
        )
        diagnostics = load_times.of_diagnostics(diagnostics)
    check_anomalies(warehouse, dimension, diagnostics, run)

    tables = [
        (table.name, table.layer, table.read())
        for table in (*warehouse.prepared.values(), warehouse.dimension)
    ]
    tables += [(name, GOLD, df) for name, df in views.items()]
    row_counts = (
        df.selectExpr(
            f"'{name}' AS table_name", f"'{layer}' AS layer", "count(*) AS row_count"
        )
        for name, layer, df in tables
    )
    statuses = {"checks_passed": PASS, "checks_warned": WARN, "checks_failed": ERROR}
    check_counts = check_results.groupBy("table_name").agg(
        *(
            F.count_if(F.col("status") == status).alias(column)
            for column, status in statuses.items()
        )
    )
    return (
        reduce(DataFrame.unionByName, row_counts)
        .join(check_counts, "table_name", "left")
        .fillna(0, list(statuses))
    )


def refresh_table(
    warehouse: Warehouse,
    name: str,
    run_at: datetime,
    source_stores: DataFrame | None = None,
    full_refresh: bool = False,
    config: MatchConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Refresh one of ``REFRESHABLE_TABLES``, incrementally or in full, and return its stored rows.

    A prepared table is loaded from ``source_stores``, and the dimension from the stored prepared
    tables. The other refreshable tables are not modified.
    """
    mode = Mode.FULL_REFRESH if full_refresh else Mode.INCREMENTAL
    if name == DIMENSION:
        load_dimension(warehouse, run_at, mode, config)
        return warehouse.dimension.read()
    if name not in PREPARED_TABLES:
        raise ValueError(
            f"Cannot refresh {name!r}; choose one of {', '.join(REFRESHABLE_TABLES)}"
        )
    if source_stores is None:
        raise ValueError(f"{name} can only be refreshed from its store list")
    load_source(warehouse, source_stores, PREPARED_TABLES[name], run_at, mode, config)
    return warehouse.prepared[PREPARED_TABLES[name]].read()


def build_table(
    trial: Warehouse,
    name: str,
    upstream: Warehouse,
    run_at: datetime,
    config: MatchConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Build one of ``SELECTABLE_TABLES`` in ``trial`` from the tables stored in ``upstream``.

    Nothing upstream is rebuilt or written, so rule changes, including stop word changes, can be tested
    on production data. Each combination of config and upstream table state gets its own version.
    """
    input_tables = (*upstream.prepared.values(), upstream.dimension)
    run = Run(
        "trial",
        run_at,
        config.digest(
            upstream.root, *(len(table.versions()) for table in input_tables)
        ),
    )
    if name == DIMENSION:
        table, df = trial.dimension, unify(
            upstream.read_prepared().under_rule(config), config
        )
    elif name == MATCHED_VIEW:
        table, df = trial.table(GOLD, name), matched_stores(upstream.dimension.read())
    elif name == DIAGNOSTICS_VIEW:
        table, unmatched = trial.table(GOLD, name), reclean_unmatched_stores(
            upstream.dimension.read(), config
        )
        df = unmatched_diagnostics(
            unmatched, upstream.read_prepared().recleaned(config), config
        )
    else:
        raise ValueError(
            f"Cannot build {name!r}; choose one of {', '.join(SELECTABLE_TABLES)}"
        )
    version = table.replace(df, run.name)
    if name == DIMENSION:
        log_run(trial, run)
    return table.read(version.number)
