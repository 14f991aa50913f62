-- Roster days with two or more distinct job values (null counting as one).
WITH roster AS (
    SELECT w.user_id, CAST(d.day AS DATE) AS work_date
    FROM workers w
    CROSS JOIN generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-03-31', INTERVAL 1 DAY) AS d(day)
    WHERE w.enabled AND w.branch_id = 1
)
SELECT r.user_id, r.work_date,
       CAST(count(DISTINCT j.job_code) + max(CASE WHEN j.job_code IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS n_jobs,
       CAST(COALESCE(sum(j.minutes), 0) AS INTEGER) AS minutes,
       max(j.job_code) AS job_code
FROM roster r JOIN job_time j ON j.user_id = r.user_id AND j.work_date = r.work_date
GROUP BY r.user_id, r.work_date
HAVING count(DISTINCT j.job_code) + max(CASE WHEN j.job_code IS NULL THEN 1 ELSE 0 END) >= 2
