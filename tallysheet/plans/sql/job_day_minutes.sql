-- Minutes per roster day and distinct job code (null is one value); idle days give (null, 0).
WITH roster AS (
    SELECT w.user_id, CAST(d.day AS DATE) AS work_date
    FROM workers w
    CROSS JOIN generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-03-31', INTERVAL 1 DAY) AS d(day)
    WHERE w.enabled AND w.branch_id = 1
),
booked AS (
    SELECT r.user_id, r.work_date, j.job_code, CAST(COALESCE(sum(j.minutes), 0) AS INTEGER) AS minutes
    FROM roster r JOIN job_time j ON j.user_id = r.user_id AND j.work_date = r.work_date
    GROUP BY r.user_id, r.work_date, j.job_code
)
SELECT * FROM booked
UNION ALL
SELECT r.user_id, r.work_date, NULL, 0
FROM roster r
WHERE NOT EXISTS (SELECT 1 FROM job_time j WHERE j.user_id = r.user_id AND j.work_date = r.work_date)
