-- Per grid row: summed hour cells and counted leave cells.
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
),
tp AS (
    SELECT ts.*,
           CAST(CASE WHEN day(work_date) >= 26 THEN make_date(year(work_date), month(work_date), 26)
                     ELSE date_trunc('month', work_date) - INTERVAL 1 MONTH + INTERVAL 25 DAY END AS DATE) AS period_start
    FROM ts
),
placed AS (
    SELECT t.*,
           CASE WHEN t.job_code IS NOT NULL THEN t.job_code
                WHEN t.minutes = 0 THEN
                    (SELECT t2.job_code FROM tp t2
                      WHERE t2.user_id = t.user_id AND t2.period_start = t.period_start AND t2.job_code IS NOT NULL
                      ORDER BY t2.work_date LIMIT 1)
                ELSE
                    (SELECT t2.job_code FROM tp t2
                      WHERE t2.user_id = t.user_id AND t2.period_start = t.period_start
                        AND t2.work_date > t.work_date AND t2.job_code IS NOT NULL
                        AND NOT EXISTS (SELECT 1 FROM tp t3
                                         WHERE t3.user_id = t.user_id AND t3.period_start = t.period_start
                                           AND t3.job_code = t2.job_code AND t3.work_date < t2.work_date)
                      ORDER BY t2.work_date LIMIT 1)
           END AS row_job
    FROM tp t
)
SELECT user_id, row_job AS job_code, period_start,
       CAST(COALESCE(sum(floor((minutes + 15) / 30.0) / 2.0) FILTER (WHERE leave_id IS NULL), 0) AS DECIMAL(10,1)) AS total,
       CAST(count(*) FILTER (WHERE leave_id IS NOT NULL) AS INTEGER) AS n_leave
FROM placed
GROUP BY user_id, row_job, period_start
