-- The active lowest-id settings moved on a calendar month.
WITH done AS (
    SELECT min(id) AS id FROM periods WHERE active GROUP BY department_id, user_category_id
)
SELECT p.id,
       CASE WHEN d.id IS NOT NULL THEN CAST(p.from_date + INTERVAL 1 MONTH AS DATE) ELSE p.from_date END AS from_date,
       CASE WHEN d.id IS NOT NULL THEN CAST(p.to_date + INTERVAL 1 MONTH AS DATE) ELSE p.to_date END AS to_date,
       CASE WHEN d.id IS NOT NULL THEN p.trigger_at + INTERVAL 1 MONTH ELSE p.trigger_at END AS trigger_at,
       d.id IS NOT NULL AS rolled
FROM periods p LEFT JOIN done d ON d.id = p.id
