-- Each deduction's first failed test.
WITH m AS (
    SELECT user_id,
           CASE WHEN hours_per_day IS NULL OR hours_per_day NOT BETWEEN 0 AND 24 THEN 'hours_per_day not within 0-24'
                WHEN NOT (from_date <= to_date) OR from_date IS NULL OR to_date IS NULL THEN 'from_date after to_date'
                WHEN remarks IS NOT NULL AND NOT regexp_full_match(remarks, '[A-Za-z0-9\s.,!?''\-]*')
                     THEN 'remarks hold characters other than letters, digits, spaces and .,!?''-'
           END AS message
    FROM deductions
)
SELECT user_id, CASE WHEN message IS NULL THEN 'ok' ELSE 'failed' END AS status, message FROM m
