SELECT *, triggered_stores / nullif(dimension_rows, 0) AS triggered_share, (triggered_share > 0.05) IS TRUE AS refresh_needed
FROM (SELECT count(*) AS triggered_stores FROM ${reprocess_triggers}), (SELECT count(*) AS dimension_rows FROM ${unify_stores})
