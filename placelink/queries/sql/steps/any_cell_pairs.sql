-- Each GI row `a` of the table `prepared` with each TH row `b` under 550 metres to its north or south.
SELECT a, b FROM prepared a JOIN prepared b ON b.latitude BETWEEN a.latitude - 0.005 AND a.latitude + 0.005
WHERE a.source = 'GI' AND b.source = 'TH'
