WITH dimension AS ${unify_incremental},
superseded AS (
    SELECT unnest(['GI_' || store_id[:32], 'TH_' || store_id[34:]]) AS store_id
    FROM dimension WHERE record_status = 'MATCHED' AND store_id <> 'UNKNOWN'
)
FROM dimension ANTI JOIN superseded USING (store_id)
