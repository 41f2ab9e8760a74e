WITH verdicts AS (
    SELECT delivery_id, batch_no, unnest([
        ('not_null:source', 'error', source IS NULL),
        ('not_null:id', 'error', id IS NULL),
        ('accepted:source', 'error', source NOT IN ('GI', 'TH')),
        ('between:latitude', 'error', abs(latitude) > 90),
        ('between:longitude', 'error', abs(longitude) > 180),
        ('non_zero:latitude', 'error', latitude = 0),
        ('non_zero:longitude', 'error', longitude = 0),
        ('not_null:name', 'warn', name IS NULL),
        ('not_null:updated_at', 'warn', updated_at IS NULL),
        ('not_null:latitude', 'warn', latitude IS NULL AND name IS DISTINCT FROM 'TO DELETE'),
        ('not_null:longitude', 'warn', longitude IS NULL AND name IS DISTINCT FROM 'TO DELETE')
    ]) AS verdict FROM ${distinct_deliveries}
)
SELECT delivery_id, verdict[1] AS check_name, verdict[2] AS severity, batch_no FROM verdicts WHERE verdict[3]
