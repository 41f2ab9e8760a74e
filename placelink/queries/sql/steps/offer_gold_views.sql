-- Both gold views of a screened build from the table `listings`, and one row without a view; none if it fails a check.
WITH candidates AS ${prepare_listings}, built AS ${unify_listings}, dimension AS ${screen_dimension}
FROM (
    SELECT 'unmatched_diagnostics' AS view_name, store_id, candidate_rank, unmatched_name AS store_name,
           unmatched_lat AS latitude, unmatched_lon AS longitude, closest_candidate_id, failure_reason
    FROM ${explain_candidates}
    UNION ALL BY NAME
    SELECT 'matched_stores' AS view_name, store_id, store_name, latitude, longitude FROM dimension WHERE record_status = 'MATCHED'
    UNION ALL BY NAME SELECT NULL AS view_name
) WHERE (SELECT failed_checks FROM ${audit_dimension}) = 0
