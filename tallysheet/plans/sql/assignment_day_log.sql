-- Requests uploaded on 2024-02-06 with the department of the worker of that id.
WITH t AS (
    SELECT seq, trim(user_id) AS user_id, trim(job_code) AS job_code, trim(from_date) AS f, trim(to_date) AS tt,
           created_by, uploaded_at
    FROM assignment_requests
),
m AS (
    SELECT *,
           COALESCE(CASE WHEN user_id IS NULL OR user_id = '' THEN 'user_id is empty' END,
                    CASE WHEN job_code IS NULL OR job_code = '' THEN 'job_code is empty' END,
                    CASE WHEN f IS NULL OR f = '' THEN 'from_date is empty' END,
                    CASE WHEN tt IS NULL OR tt = '' THEN 'to_date is empty' END,
                    'from_date ' || (CASE WHEN NOT regexp_full_match(f, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN 'not yyyy-MM-dd HH:mm:ss.SSS' WHEN try_strptime(f, '%Y-%m-%d %H:%M:%S.%g') IS NULL THEN 'not a real date' WHEN year(try_strptime(f, '%Y-%m-%d %H:%M:%S.%g')) NOT BETWEEN 1900 AND 2099 THEN 'year outside 1900-2099' END),
                    'to_date ' || (CASE WHEN NOT regexp_full_match(tt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN 'not yyyy-MM-dd HH:mm:ss.SSS' WHEN try_strptime(tt, '%Y-%m-%d %H:%M:%S.%g') IS NULL THEN 'not a real date' WHEN year(try_strptime(tt, '%Y-%m-%d %H:%M:%S.%g')) NOT BETWEEN 1900 AND 2099 THEN 'year outside 1900-2099' END)) AS message
    FROM t
),
v AS (
    SELECT seq, user_id, job_code,
           CASE WHEN message IS NULL THEN CAST(try_strptime(f, '%Y-%m-%d %H:%M:%S.%g') AS DATE) END AS from_date,
           CASE WHEN message IS NULL THEN CAST(try_strptime(tt, '%Y-%m-%d %H:%M:%S.%g') AS DATE) END AS to_date,
           CASE WHEN message IS NULL THEN 'ok' ELSE 'failed' END AS status, message, created_by, uploaded_at
    FROM m
),
c AS (
    SELECT v.seq,
           CASE WHEN v.from_date > v.to_date THEN 'from_after_to'
                WHEN NOT EXISTS (SELECT 1 FROM workers w WHERE w.user_id = v.user_id) THEN 'unknown_worker'
                WHEN NOT EXISTS (SELECT 1 FROM jobs j WHERE j.job_code = v.job_code) THEN 'unknown_job'
                WHEN EXISTS (SELECT 1 FROM jobs j WHERE j.job_code = v.job_code
                               AND (j.from_date > v.from_date OR j.to_date < v.to_date)) THEN 'outside_job'
           END AS reason
    FROM v WHERE v.status = 'ok'
)
SELECT v.seq, v.created_by, v.user_id, v.job_code,
       CASE WHEN v.status = 'ok' AND c.reason IS NULL THEN 'ok' ELSE 'failed' END AS status,
       (SELECT min(o.name) FROM org_units o JOIN workers w ON o.kind = 'department' AND o.id = w.department_id WHERE w.user_id = v.user_id) AS department_name
FROM v LEFT JOIN c ON c.seq = v.seq
WHERE CAST(v.uploaded_at AS DATE) = DATE '2024-02-06'
