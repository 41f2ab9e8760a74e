-- Grades the table `counted` of row checks and the table `asserted` of assertions.
SELECT *, if(failures = 0, 'pass', severity) AS status FROM (
    SELECT c[1] AS check_name, c[2] AS severity, NULL::DOUBLE AS observed, c[3]::BIGINT AS failures FROM counted t(c)
    UNION ALL
    SELECT c[1], c[2], c[3]::DOUBLE, (c[4] IS FALSE)::BIGINT FROM asserted t(c)
)
