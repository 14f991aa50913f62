-- Clocked hours of each timesheet day beside the ledger hours of the same worker, day and job.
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
SELECT ts.user_id,
       CASE WHEN regexp_matches(ts.user_id, '[0-9]')
            THEN regexp_replace(ts.user_id, '^([^0-9]*)([0-9])', '\1-\2') ELSE ts.user_id END AS personnel_no,
       ts.work_date, ts.job_code, ts.minutes,
       CAST(floor((ts.minutes + 15) / 30.0) / 2.0 AS DECIMAL(10,1)) AS clocked_hours,
       CAST(COALESCE(b.billed, 0) AS DECIMAL(10,1)) AS billed_hours,
       CAST(floor((ts.minutes + 15) / 30.0) / 2.0 - COALESCE(b.billed, 0) AS DECIMAL(10,1)) AS difference
FROM ts
LEFT JOIN (SELECT personnel_no, work_date, job_code, sum(hours) AS billed
           FROM ledger GROUP BY ALL) b
  ON b.personnel_no = CASE WHEN regexp_matches(ts.user_id, '[0-9]')
            THEN regexp_replace(ts.user_id, '^([^0-9]*)([0-9])', '\1-\2') ELSE ts.user_id END
 AND b.work_date = ts.work_date AND b.job_code = ts.job_code
