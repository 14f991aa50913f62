-- The grid: each day's row job found by correlated lookups of the first and the next new job,
-- then pivoted with FILTER.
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
       max(COALESCE(leave_id, printf('%.1f', floor((minutes + 15) / 30.0) / 2.0))) FILTER (WHERE day(work_date) = 26) AS d26,
       max(COALESCE(leave_id, printf('%.1f', floor((minutes + 15) / 30.0) / 2.0))) FILTER (WHERE day(work_date) = 27) AS d27,
       max(COALESCE(leave_id, printf('%.1f', floor((minutes + 15) / 30.0) / 2.0))) FILTER (WHERE day(work_date) = 28) AS d28,
       max(COALESCE(leave_id, printf('%.1f', floor((minutes + 15) / 30.0) / 2.0))) FILTER (WHERE day(work_date) = 29) AS d29,
       max(COALESCE(leave_id, printf('%.1f', floor((minutes + 15) / 30.0) / 2.0))) FILTER (WHERE day(work_date) = 30) AS d30,
       max(COALESCE(leave_id, printf('%.1f', floor((minutes + 15) / 30.0) / 2.0))) FILTER (WHERE day(work_date) = 31) AS d31,
       max(COALESCE(leave_id, printf('%.1f', floor((minutes + 15) / 30.0) / 2.0))) FILTER (WHERE day(work_date) = 1) AS d01,
       max(COALESCE(leave_id, printf('%.1f', floor((minutes + 15) / 30.0) / 2.0))) FILTER (WHERE day(work_date) = 2) AS d02,
       max(COALESCE(leave_id, printf('%.1f', floor((minutes + 15) / 30.0) / 2.0))) FILTER (WHERE day(work_date) = 3) AS d03,
       max(COALESCE(leave_id, printf('%.1f', floor((minutes + 15) / 30.0) / 2.0))) FILTER (WHERE day(work_date) = 4) AS d04,
       max(COALESCE(leave_id, printf('%.1f', floor((minutes + 15) / 30.0) / 2.0))) FILTER (WHERE day(work_date) = 5) AS d05,
       max(COALESCE(leave_id, printf('%.1f', floor((minutes + 15) / 30.0) / 2.0))) FILTER (WHERE day(work_date) = 6) AS d06,
       max(COALESCE(leave_id, printf('%.1f', floor((minutes + 15) / 30.0) / 2.0))) FILTER (WHERE day(work_date) = 7) AS d07,
       max(COALESCE(leave_id, printf('%.1f', floor((minutes + 15) / 30.0) / 2.0))) FILTER (WHERE day(work_date) = 8) AS d08,
       max(COALESCE(leave_id, printf('%.1f', floor((minutes + 15) / 30.0) / 2.0))) FILTER (WHERE day(work_date) = 9) AS d09,
       max(COALESCE(leave_id, printf('%.1f', floor((minutes + 15) / 30.0) / 2.0))) FILTER (WHERE day(work_date) = 10) AS d10,
       max(COALESCE(leave_id, printf('%.1f', floor((minutes + 15) / 30.0) / 2.0))) FILTER (WHERE day(work_date) = 11) AS d11,
       max(COALESCE(leave_id, printf('%.1f', floor((minutes + 15) / 30.0) / 2.0))) FILTER (WHERE day(work_date) = 12) AS d12,
       max(COALESCE(leave_id, printf('%.1f', floor((minutes + 15) / 30.0) / 2.0))) FILTER (WHERE day(work_date) = 13) AS d13,
       max(COALESCE(leave_id, printf('%.1f', floor((minutes + 15) / 30.0) / 2.0))) FILTER (WHERE day(work_date) = 14) AS d14,
       max(COALESCE(leave_id, printf('%.1f', floor((minutes + 15) / 30.0) / 2.0))) FILTER (WHERE day(work_date) = 15) AS d15,
       max(COALESCE(leave_id, printf('%.1f', floor((minutes + 15) / 30.0) / 2.0))) FILTER (WHERE day(work_date) = 16) AS d16,
       max(COALESCE(leave_id, printf('%.1f', floor((minutes + 15) / 30.0) / 2.0))) FILTER (WHERE day(work_date) = 17) AS d17,
       max(COALESCE(leave_id, printf('%.1f', floor((minutes + 15) / 30.0) / 2.0))) FILTER (WHERE day(work_date) = 18) AS d18,
       max(COALESCE(leave_id, printf('%.1f', floor((minutes + 15) / 30.0) / 2.0))) FILTER (WHERE day(work_date) = 19) AS d19,
       max(COALESCE(leave_id, printf('%.1f', floor((minutes + 15) / 30.0) / 2.0))) FILTER (WHERE day(work_date) = 20) AS d20,
       max(COALESCE(leave_id, printf('%.1f', floor((minutes + 15) / 30.0) / 2.0))) FILTER (WHERE day(work_date) = 21) AS d21,
       max(COALESCE(leave_id, printf('%.1f', floor((minutes + 15) / 30.0) / 2.0))) FILTER (WHERE day(work_date) = 22) AS d22,
       max(COALESCE(leave_id, printf('%.1f', floor((minutes + 15) / 30.0) / 2.0))) FILTER (WHERE day(work_date) = 23) AS d23,
       max(COALESCE(leave_id, printf('%.1f', floor((minutes + 15) / 30.0) / 2.0))) FILTER (WHERE day(work_date) = 24) AS d24,
       max(COALESCE(leave_id, printf('%.1f', floor((minutes + 15) / 30.0) / 2.0))) FILTER (WHERE day(work_date) = 25) AS d25
FROM placed
GROUP BY user_id, row_job, period_start
