-- Timesheet rows inner-joined to the six unit names.
WITH roster AS (
    SELECT w.*, CAST(d.day AS DATE) AS work_date
    FROM workers w
    CROSS JOIN generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-03-31', INTERVAL 1 DAY) AS d(day)
    WHERE w.enabled AND w.branch_id = 1
),
ts AS (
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
)
SELECT ts.user_id, ts.work_date, ts.minutes, a.name AS branch_name, b.name AS department_name, c.name AS user_category_name, d.name AS employee_category_name, e.name AS designation_name, f.name AS section_name
FROM ts
JOIN (SELECT DISTINCT id, name FROM org_units WHERE kind = 'branch') a ON a.id = ts.branch_id
JOIN (SELECT DISTINCT id, name FROM org_units WHERE kind = 'department') b ON b.id = ts.department_id
JOIN (SELECT DISTINCT id, name FROM org_units WHERE kind = 'user_category') c ON c.id = ts.user_category_id
JOIN (SELECT DISTINCT id, name FROM org_units WHERE kind = 'employee_category') d ON d.id = ts.employee_category_id
JOIN (SELECT DISTINCT id, name FROM org_units WHERE kind = 'designation') e ON e.id = ts.designation_id
JOIN (SELECT DISTINCT id, name FROM org_units WHERE kind = 'section') f ON f.id = ts.section_id
