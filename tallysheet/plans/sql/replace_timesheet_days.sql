-- Early timesheet (entries before March) for January and February, refreshed by the full
-- timesheet of February and March: the newer rows win their keys.
WITH early AS (SELECT * FROM job_time WHERE entered_at < TIMESTAMP '2024-03-01'),
roster AS (
    SELECT w.*, CAST(d.day AS DATE) AS work_date
    FROM workers w
    CROSS JOIN generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-02-29', INTERVAL 1 DAY) AS d(day)
    WHERE w.enabled AND w.branch_id = 1
),
roster2 AS (
    SELECT w.*, CAST(d.day AS DATE) AS work_date
    FROM workers w
    CROSS JOIN generate_series(TIMESTAMP '2024-02-01', TIMESTAMP '2024-03-31', INTERVAL 1 DAY) AS d(day)
    WHERE w.enabled AND w.branch_id = 1
),
base AS (
SELECT r.user_id, r.work_date, r.name,
       (SELECT max(j.job_code) FROM early j
         WHERE j.user_id = r.user_id AND j.work_date = r.work_date) AS job_code,
       CAST(COALESCE((SELECT sum(j.minutes) FROM early j
         WHERE j.user_id = r.user_id AND j.work_date = r.work_date), 0) AS INTEGER) AS minutes,
       (SELECT max(l.leave_id) FROM leaves l
         WHERE l.user_id = r.user_id AND r.work_date >= l.from_date AND r.work_date <= l.to_date) AS leave_id,
       r.branch_id, r.department_id, r.user_category_id, r.employee_category_id,
       r.designation_id, r.section_id, r.group3_id
FROM roster r
),
newer AS (
SELECT r.user_id, r.work_date, r.name,
       (SELECT max(j.job_code) FROM job_time j
         WHERE j.user_id = r.user_id AND j.work_date = r.work_date) AS job_code,
       CAST(COALESCE((SELECT sum(j.minutes) FROM job_time j
         WHERE j.user_id = r.user_id AND j.work_date = r.work_date), 0) AS INTEGER) AS minutes,
       (SELECT max(l.leave_id) FROM leaves l
         WHERE l.user_id = r.user_id AND r.work_date >= l.from_date AND r.work_date <= l.to_date) AS leave_id,
       r.branch_id, r.department_id, r.user_category_id, r.employee_category_id,
       r.designation_id, r.section_id, r.group3_id
FROM roster2 r
)
SELECT user_id, work_date, job_code, minutes, leave_id FROM base b
WHERE NOT EXISTS (SELECT 1 FROM newer n WHERE n.user_id = b.user_id AND n.work_date = b.work_date)
UNION ALL
SELECT user_id, work_date, job_code, minutes, leave_id FROM newer
