-- The rows of the table `built` that may be published.
FROM built QUALIFY count(*) OVER (PARTITION BY store_id) = 1 AND store_name <> 'TO DELETE'
