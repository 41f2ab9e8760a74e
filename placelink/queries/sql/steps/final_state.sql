-- Both store lists after the whole feed.
FROM ${nightly_states} WHERE run_no = (SELECT count(DISTINCT batch_no) FROM store_feed)
