-- The GI stores whose winner in the table `revised` differs from that under the current rule.
SELECT gi_generated_id,
    CASE WHEN o.match_score IS NULL THEN 'GAINED' WHEN n.match_score IS NULL THEN 'LOST'
         WHEN o.th_generated_id IS DISTINCT FROM n.th_generated_id THEN 'SWITCHED'
         WHEN o.match_score <> n.match_score THEN 'RESCORED' END AS effect,
    o.th_generated_id AS old_th_generated_id, n.th_generated_id AS new_th_generated_id,
    o.match_score AS old_score, n.match_score AS new_score
FROM ${best_matches} o FULL JOIN (
    SELECT a.generated_id AS gi_generated_id, b.generated_id AS th_generated_id, match_score FROM revised
) n USING (gi_generated_id)
WHERE gi_generated_id IS NOT NULL AND effect IS NOT NULL
