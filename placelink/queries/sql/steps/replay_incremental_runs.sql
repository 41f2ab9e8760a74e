-- The dimension after each run of the table `listings` was loaded incrementally.
WITH first_version AS (SELECT 0 AS run_no, * FROM ${unify_stores}) FROM ${continue_incremental_runs}
