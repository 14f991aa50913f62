-- Timesheet days and ledger rows stacked in one table, then summed per job and period.
WITH sheet AS (
    -- One row per enabled branch-1 worker and day; minutes, greatest job and greatest covering leave
    -- looked up by correlated subqueries.
    WITH roster AS (
        SELECT w.*, CAST(d.day AS DATE) AS work_date
        FROM workers w
        CROSS JOIN generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-03-31', INTERVAL 1 DAY) AS d(day)
        WHERE w.enabled AND w.branch_id = 1
    )
    SELECT r.user_id, r.work_date, r.name,
           (SELECT max(j.job_code) FROM job_time j
             WHERE j.user_id = r.user_id AND j.work_date = r.work_date) AS job_code,
           CAST(COALESCE((SELECT sum(j.minutes) FROM job_time j
             WHERE j.user_id = r.user_id AND j.work_date = r.work_date), 0) AS INTEGER) AS minutes,
           (SELECT max(l.leave_id) FROM leaves l
             WHERE l.user_id = r.user_id AND r.work_date >= l.from_date AND r.work_date <= l.to_date) AS leave_id,
           r.branch_id, r.department_id, r.user_category_id, r.employee_category_id,
           r.designation_id, r.section_id, r.group3_id
    FROM roster r
), stacked AS (
    SELECT job_code, work_date, CASE WHEN minutes > 0 THEN user_id END AS worker, floor((minutes + 15) / 30.0) / 2.0 AS clocked,
           0.0 AS synced, 0.0 AS sendable, 0.0 AS failed
    FROM sheet WHERE job_code IS NOT NULL
    UNION ALL
    SELECT job_code, work_date, NULL, 0, CASE WHEN synced THEN hours ELSE 0 END,
           CASE WHEN NOT synced AND NOT error THEN hours ELSE 0 END, CASE WHEN NOT synced AND error THEN hours ELSE 0 END
    FROM ledger
)
SELECT job_code, CAST(date_trunc('month', work_date - INTERVAL 25 DAY) + INTERVAL 25 DAY AS DATE) AS period_start,
       count(DISTINCT worker) AS n_workers, CAST(sum(clocked) AS DECIMAL(12,1)) AS clocked_hours,
       CAST(sum(synced) + sum(sendable) + sum(failed) AS DECIMAL(12,1)) AS billed_hours, CAST(sum(synced) AS DECIMAL(12,1)) AS synced_hours,
       CAST(sum(sendable) AS DECIMAL(12,1)) AS sendable_hours, CAST(sum(failed) AS DECIMAL(12,1)) AS failed_hours
FROM stacked GROUP BY ALL
