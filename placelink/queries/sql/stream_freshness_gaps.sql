SELECT *, (epoch_us(silent_until) - epoch_us(silent_from)) / 3.6e9 AS gap_hours, if(gap_hours > 48, 'error', 'warn') AS status
FROM (
    SELECT source, updated_at AS silent_from, lead(updated_at) OVER (PARTITION BY source ORDER BY updated_at) AS silent_until
    FROM ${listed_stores}
) WHERE gap_hours > 24
