-- Sendable rows per department, user category and pay period start.
WITH s AS (
    SELECT id, department_id, user_category_id,
           CAST(CASE WHEN user_category_id = 2 THEN date_trunc('month', work_date)
                     WHEN user_category_id = 3 AND day(work_date) >= 26
                          THEN make_date(year(work_date), month(work_date), 26)
                     WHEN user_category_id = 3
                          THEN date_trunc('month', work_date) - INTERVAL 1 MONTH + INTERVAL 25 DAY
                END AS DATE) AS period_start
    FROM ledger
    WHERE NOT synced AND NOT error
)
SELECT department_id, user_category_id, period_start,
       count(*) AS n_rows, min(id) AS min_id, max(id) AS max_id
FROM s
GROUP BY department_id, user_category_id, period_start
