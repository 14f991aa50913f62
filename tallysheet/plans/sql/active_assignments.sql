-- Overlay rows strictly around 2024-03-15.
WITH RECURSIVE t AS (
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
),
a AS (
    SELECT v.seq, v.user_id, v.job_code, v.from_date AS f, v.to_date AS t,
           row_number() OVER (PARTITION BY v.user_id ORDER BY v.seq) AS i
    FROM v JOIN c ON c.seq = v.seq
    WHERE c.reason IS NULL
),
walk(user_id, i, state) AS (
    SELECT DISTINCT user_id, 0, CAST([] AS STRUCT(j VARCHAR, f DATE, t DATE)[]) FROM a
    UNION ALL
    SELECT w.user_id, w.i + 1,
           CASE WHEN len(list_filter(w.state, lambda x: x.j = a.job_code AND x.f <= a.f AND a.t <= x.t)) > 0
                THEN w.state
                ELSE list_concat(
                    flatten(list_transform(w.state, lambda x: list_filter(
                        [{'j': x.j, 'f': x.f, 't': least(x.t, CAST(a.f - INTERVAL 1 DAY AS DATE))},
                         {'j': x.j, 'f': greatest(x.f, CAST(a.t + INTERVAL 1 DAY AS DATE)), 't': x.t}],
                        lambda y: y.f <= y.t))),
                    [{'j': a.job_code, 'f': a.f, 't': a.t}])
           END
    FROM walk w JOIN a ON a.user_id = w.user_id AND a.i = w.i + 1
),
final AS (
    SELECT user_id, unnest(state) AS s FROM walk QUALIFY i = max(i) OVER (PARTITION BY user_id)
),
ov AS (
    SELECT user_id, s.j AS job_code, s.f AS from_date, s.t AS to_date FROM final
)
SELECT * FROM ov WHERE from_date < DATE '2024-03-15' AND DATE '2024-03-15' < to_date
