-- Pay period per ledger row: calendar month for category 2, the 26th to the 25th for category 3.
WITH p AS (
    SELECT id, work_date, user_category_id,
           CASE WHEN user_category_id = 2 THEN date_trunc('month', work_date)
                WHEN user_category_id = 3 AND day(work_date) >= 26
                     THEN make_date(year(work_date), month(work_date), 26)
                WHEN user_category_id = 3
                     THEN CAST(date_trunc('month', work_date) - INTERVAL 1 MONTH + INTERVAL 25 DAY AS DATE)
           END AS ps
    FROM ledger
)
SELECT id, work_date, user_category_id, CAST(ps AS DATE) AS period_start,
       CAST(CASE WHEN user_category_id = 2 THEN last_day(work_date)
                 WHEN user_category_id = 3 THEN ps + INTERVAL 1 MONTH - INTERVAL 1 DAY END AS DATE) AS period_end
FROM p
