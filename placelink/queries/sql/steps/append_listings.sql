-- The prepared rows of the table `listings`, each key from the first run that holds it.
FROM ${prepare_listings} QUALIFY run_no = min(run_no) OVER (PARTITION BY source, generated_id)
