-- Roster days covered by a leave row; greatest code and number of covering rows.
WITH roster AS (
    SELECT w.user_id, CAST(d.day AS DATE) AS work_date
    FROM workers w
    CROSS JOIN generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-03-31', INTERVAL 1 DAY) AS d(day)
    WHERE w.enabled AND w.branch_id = 1
)
SELECT r.user_id, r.work_date, max(l.leave_id) AS leave_id, CAST(count(*) AS INTEGER) AS n_leaves
FROM roster r
JOIN leaves l ON l.user_id = r.user_id AND r.work_date BETWEEN l.from_date AND l.to_date
GROUP BY r.user_id, r.work_date
