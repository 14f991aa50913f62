-- The next ledger version: the quarter's billable rows merged into the ledger, new days
-- numbered after the highest id.
WITH ts AS (
    SELECT r.user_id, r.work_date, r.branch_id, r.department_id, r.user_category_id,
           (SELECT max(j.job_code) FROM job_time j
             WHERE j.user_id = r.user_id AND j.work_date = r.work_date) AS job_code,
           COALESCE((SELECT sum(j.minutes) FROM job_time j
             WHERE j.user_id = r.user_id AND j.work_date = r.work_date), 0) AS minutes
    FROM (SELECT w.*, CAST(d.day AS DATE) AS work_date
          FROM workers w
          CROSS JOIN generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-03-31', INTERVAL 1 DAY) AS d(day)
          WHERE w.enabled AND w.branch_id = 1) r
), priced AS (
    SELECT ts.*,
           COALESCE(jr.break_hours, 1.0) AS b,
           COALESCE(jr.travel_hours, 0.0) AS t,
           COALESCE((SELECT sum(d.hours_per_day) FROM deductions d
                      WHERE d.user_id = ts.user_id AND ts.work_date BETWEEN d.from_date AND d.to_date), 0) AS d,
           jr.max_hours AS cap,
           floor((ts.minutes + 15) / 30.0) / 2.0 AS r
    FROM ts LEFT JOIN job_rules jr ON jr.job_code = ts.job_code
),
bill AS (
SELECT user_id,
       CASE WHEN regexp_matches(user_id, '[0-9]')
            THEN regexp_replace(user_id, '^([^0-9]*)([0-9])', '\1-\2') ELSE user_id END AS personnel_no,
       work_date, job_code,
       CAST(CASE WHEN r < 8 THEN r
                 WHEN cap IS NULL THEN r - b - t - d
                 WHEN r - b - t - d < cap THEN r - b - t - d
                 ELSE cap END AS DECIMAL(4,1)) AS hours,
       'Timesheet' AS category, branch_id, department_id, user_category_id
FROM priced
WHERE job_code IS NOT NULL AND trim(job_code) <> ''
  AND minutes > 60 * b + 60 * t + d + 15
),
kept AS (
    SELECT l.id, l.personnel_no, l.work_date,
           CASE WHEN NOT l.synced AND b.work_date IS NOT NULL THEN b.job_code ELSE l.job_code END AS job_code,
           CASE WHEN NOT l.synced AND b.work_date IS NOT NULL THEN b.hours ELSE l.hours END AS hours,
           l.category, l.branch_id, l.department_id, l.user_category_id, l.synced, l.error, l.error_text,
           CASE WHEN NOT l.synced AND b.work_date IS NOT NULL
                     AND (l.hours IS DISTINCT FROM b.hours OR l.job_code IS DISTINCT FROM b.job_code)
                THEN 'updated' ELSE 'unchanged' END AS change
    FROM ledger l
    LEFT JOIN bill b ON b.personnel_no = l.personnel_no AND b.work_date = l.work_date
),
ins AS (
    SELECT CAST((SELECT COALESCE(max(id), 0) FROM ledger)
                + row_number() OVER (ORDER BY b.personnel_no, b.work_date, b.user_id) AS BIGINT) AS id,
           b.personnel_no, b.work_date, b.job_code, b.hours, 'Timesheet' AS category,
           b.branch_id, b.department_id, b.user_category_id,
           false AS synced, false AS error, CAST(NULL AS VARCHAR) AS error_text, 'inserted' AS change
    FROM bill b
    WHERE NOT EXISTS (SELECT 1 FROM ledger l
                       WHERE l.personnel_no = b.personnel_no AND l.work_date = b.work_date)
),
merged AS (
    SELECT * FROM kept
    UNION ALL
    SELECT * FROM ins
)
SELECT * FROM merged
