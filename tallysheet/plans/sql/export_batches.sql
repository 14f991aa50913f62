-- Sendable rows ranked by id per department and user category, 100 to a batch.
SELECT id, department_id, user_category_id,
       CAST(ceil(row_number() OVER (PARTITION BY department_id, user_category_id ORDER BY id) / 100.0) AS INTEGER)
           AS batch_no,
       personnel_no, strftime(work_date, '%Y-%m-%d') AS trans_date, job_code, hours, category
FROM ledger
WHERE NOT synced AND NOT error
