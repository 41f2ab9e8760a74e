WITH listed AS (
    SELECT store_id, store_name, record_status, unnest(['GI', 'TH']) AS source,
           unnest([gi_original_id, th_original_id]) AS id
    FROM ${unify_incremental}
)
SELECT listed.*, updated_at AS requested_at
FROM listed JOIN ${stream_latest_stores} USING (source, id) WHERE marked_for_deletion
