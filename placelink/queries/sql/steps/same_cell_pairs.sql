-- Each GI row `a` of the table `prepared` with each TH row `b` in its cell.
SELECT a, b FROM prepared a JOIN prepared b ON a.run_no = b.run_no AND a.geohash_1200m = b.geohash_1200m
WHERE a.source = 'GI' AND b.source = 'TH'
