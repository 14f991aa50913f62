-- The ledger grid over unsynced rows below their job's non-null cap.
WITH g AS (
    SELECT l.*, CAST(CASE WHEN day(work_date) >= 26 THEN make_date(year(work_date), month(work_date), 26)
                 ELSE date_trunc('month', work_date) - INTERVAL 1 MONTH + INTERVAL 25 DAY END AS DATE) AS period_start
    FROM ledger l
    WHERE NOT l.synced
      AND EXISTS (SELECT 1 FROM job_rules r WHERE r.job_code = l.job_code
                  AND r.max_hours IS NOT NULL AND l.hours < r.max_hours)
)
SELECT personnel_no, job_code, period_start,
       CAST(sum(hours) FILTER (WHERE day(work_date) = 26) AS DECIMAL(10,1)) AS d26,
       CAST(sum(hours) FILTER (WHERE day(work_date) = 27) AS DECIMAL(10,1)) AS d27,
       CAST(sum(hours) FILTER (WHERE day(work_date) = 28) AS DECIMAL(10,1)) AS d28,
       CAST(sum(hours) FILTER (WHERE day(work_date) = 29) AS DECIMAL(10,1)) AS d29,
       CAST(sum(hours) FILTER (WHERE day(work_date) = 30) AS DECIMAL(10,1)) AS d30,
       CAST(sum(hours) FILTER (WHERE day(work_date) = 31) AS DECIMAL(10,1)) AS d31,
       CAST(sum(hours) FILTER (WHERE day(work_date) = 1) AS DECIMAL(10,1)) AS d01,
       CAST(sum(hours) FILTER (WHERE day(work_date) = 2) AS DECIMAL(10,1)) AS d02,
       CAST(sum(hours) FILTER (WHERE day(work_date) = 3) AS DECIMAL(10,1)) AS d03,
       CAST(sum(hours) FILTER (WHERE day(work_date) = 4) AS DECIMAL(10,1)) AS d04,
       CAST(sum(hours) FILTER (WHERE day(work_date) = 5) AS DECIMAL(10,1)) AS d05,
       CAST(sum(hours) FILTER (WHERE day(work_date) = 6) AS DECIMAL(10,1)) AS d06,
       CAST(sum(hours) FILTER (WHERE day(work_date) = 7) AS DECIMAL(10,1)) AS d07,
       CAST(sum(hours) FILTER (WHERE day(work_date) = 8) AS DECIMAL(10,1)) AS d08,
       CAST(sum(hours) FILTER (WHERE day(work_date) = 9) AS DECIMAL(10,1)) AS d09,
       CAST(sum(hours) FILTER (WHERE day(work_date) = 10) AS DECIMAL(10,1)) AS d10,
       CAST(sum(hours) FILTER (WHERE day(work_date) = 11) AS DECIMAL(10,1)) AS d11,
       CAST(sum(hours) FILTER (WHERE day(work_date) = 12) AS DECIMAL(10,1)) AS d12,
       CAST(sum(hours) FILTER (WHERE day(work_date) = 13) AS DECIMAL(10,1)) AS d13,
       CAST(sum(hours) FILTER (WHERE day(work_date) = 14) AS DECIMAL(10,1)) AS d14,
       CAST(sum(hours) FILTER (WHERE day(work_date) = 15) AS DECIMAL(10,1)) AS d15,
       CAST(sum(hours) FILTER (WHERE day(work_date) = 16) AS DECIMAL(10,1)) AS d16,
       CAST(sum(hours) FILTER (WHERE day(work_date) = 17) AS DECIMAL(10,1)) AS d17,
       CAST(sum(hours) FILTER (WHERE day(work_date) = 18) AS DECIMAL(10,1)) AS d18,
       CAST(sum(hours) FILTER (WHERE day(work_date) = 19) AS DECIMAL(10,1)) AS d19,
       CAST(sum(hours) FILTER (WHERE day(work_date) = 20) AS DECIMAL(10,1)) AS d20,
       CAST(sum(hours) FILTER (WHERE day(work_date) = 21) AS DECIMAL(10,1)) AS d21,
       CAST(sum(hours) FILTER (WHERE day(work_date) = 22) AS DECIMAL(10,1)) AS d22,
       CAST(sum(hours) FILTER (WHERE day(work_date) = 23) AS DECIMAL(10,1)) AS d23,
       CAST(sum(hours) FILTER (WHERE day(work_date) = 24) AS DECIMAL(10,1)) AS d24,
       CAST(sum(hours) FILTER (WHERE day(work_date) = 25) AS DECIMAL(10,1)) AS d25
FROM g
GROUP BY personnel_no, job_code, period_start
