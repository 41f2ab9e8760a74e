-- Twelve hours after the last nightly run.
SELECT max(run_at) + INTERVAL 12 HOUR FROM ${nightly_runs}
