-- Absent days found by lookups; a run starts where the day before is no absence, and takes all days up to the next start.
WITH roster AS (
    -- Every enabled worker of branch 1 on every day of 2024-01-01..2024-03-31.
    SELECT w.user_id, CAST(d.day AS DATE) AS work_date
    FROM workers w
    CROSS JOIN generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-03-31', INTERVAL 1 DAY) AS d(day)
    WHERE w.enabled AND w.branch_id = 1
), absent AS (
    SELECT r.* FROM roster r
    WHERE NOT EXISTS (SELECT 1 FROM job_time j WHERE j.user_id = r.user_id AND j.work_date = r.work_date AND j.minutes > 0)
      AND NOT EXISTS (SELECT 1 FROM punches p WHERE p.user_id = r.user_id AND CAST(p.ts AS DATE) = r.work_date AND p.processed)
      AND NOT EXISTS (SELECT 1 FROM leaves l WHERE l.user_id = r.user_id AND r.work_date BETWEEN l.from_date AND l.to_date)
), marked AS (
    SELECT *, COALESCE(work_date - lag(work_date) OVER (PARTITION BY user_id ORDER BY work_date) > 1, true) AS starts FROM absent
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY work_date) AS run FROM marked
)
SELECT user_id, min(work_date) AS from_date, max(work_date) AS to_date, CAST(max(work_date) - min(work_date) + 1 AS INTEGER) AS n_days
FROM numbered GROUP BY user_id, run
