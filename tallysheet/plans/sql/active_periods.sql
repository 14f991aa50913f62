-- The lowest-id active row per department and user category.
SELECT department_id, user_category_id, id, trigger_at, from_date, to_date
FROM periods p
WHERE active AND id = (SELECT min(q.id) FROM periods q
                        WHERE q.active AND q.department_id = p.department_id
                          AND q.user_category_id = p.user_category_id)
