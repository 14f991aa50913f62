-- Every enabled worker of branch 1 on every day of 2024-01-01..2024-03-31.
SELECT w.user_id, CAST(d.day AS DATE) AS work_date
FROM workers w
CROSS JOIN generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-03-31', INTERVAL 1 DAY) AS d(day)
WHERE w.enabled AND w.branch_id = 1
