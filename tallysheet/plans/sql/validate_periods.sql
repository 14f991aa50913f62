-- Each setting's first failed ordering test.
SELECT id,
       CASE WHEN CAST(trigger_at AS DATE) > to_date AND to_date > from_date THEN 'ok' ELSE 'failed' END AS status,
       CASE WHEN NOT (CAST(trigger_at AS DATE) > to_date) THEN 'trigger not after end'
            WHEN NOT (to_date > from_date) THEN 'end not after start' END AS message
FROM periods
