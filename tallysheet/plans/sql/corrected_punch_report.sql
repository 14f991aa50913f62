-- The recursive pairing over the clock's punches and those of files without a bad row.
WITH RECURSIVE checked AS (
    SELECT *, regexp_full_match(user_id, '[A-Z0-9]+(-[A-Z0-9]+)?') AND regexp_full_match(attendance_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
              AND COALESCE(try_strptime(attendance_date, '%d/%m/%Y') <= DATE '2024-03-31', false)
              AND regexp_full_match(in_time, '([01][0-9]|2[0-3]):[0-5][0-9]') AND regexp_full_match(out_time, '([01][0-9]|2[0-3]):[0-5][0-9]') AS good
    FROM corrections
),
accepted AS (
    SELECT user_id, in_time, out_time, attendance_date AS d, left(in_time, 2) > left(out_time, 2) AS night
    FROM checked WHERE file_id NOT IN (SELECT file_id FROM checked WHERE NOT good)
),
clock AS (
    SELECT DISTINCT user_id, ts, io_type FROM punches WHERE processed
),
extra AS (
    SELECT user_id, strptime(d || ' ' || in_time, '%d/%m/%Y %H:%M') AS ts, 0 AS io_type FROM accepted
    UNION
    SELECT user_id, strptime(d || ' ' || out_time, '%d/%m/%Y %H:%M') + CASE WHEN night THEN INTERVAL 1 DAY ELSE INTERVAL 0 DAY END, 1 FROM accepted
    EXCEPT
    SELECT user_id, ts, io_type FROM clock
),
p AS (
    SELECT * FROM clock UNION ALL SELECT * FROM extra
),
e AS (
    SELECT user_id, CAST(ts AS DATE) AS d, ts, io_type,
           row_number() OVER (PARTITION BY user_id, CAST(ts AS DATE)
                              ORDER BY date_trunc('minute', ts), io_type DESC, ts) AS i
    FROM p
),
walk(user_id, d, i, open, pairs) AS (
    SELECT DISTINCT user_id, d, 0, CAST([] AS TIMESTAMP[]), CAST([] AS STRUCT(i TIMESTAMP, o TIMESTAMP)[])
    FROM e
    UNION ALL
    SELECT w.user_id, w.d, w.i + 1,
           CASE WHEN e.io_type = 0 THEN list_append(w.open, e.ts)
                WHEN len(w.open) > 0 AND date_trunc('minute', w.open[1]) < date_trunc('minute', e.ts)
                     THEN w.open[2:]
                ELSE w.open END,
           CASE WHEN e.io_type = 0 THEN w.pairs
                WHEN len(w.open) > 0 AND date_trunc('minute', w.open[1]) < date_trunc('minute', e.ts)
                     THEN list_append(w.pairs, {'i': w.open[1], 'o': e.ts})
                ELSE list_append(w.pairs, {'i': NULL, 'o': e.ts}) END
    FROM walk w
    JOIN e ON e.user_id = w.user_id AND e.d = w.d AND e.i = w.i + 1
),
last_state AS (
    SELECT * FROM walk QUALIFY i = max(i) OVER (PARTITION BY user_id, d)
),
pairs AS (
    SELECT user_id, d AS work_date, x.i AS in_ts, x.o AS out_ts
    FROM (SELECT user_id, d, unnest(pairs) AS x FROM last_state)
    UNION ALL
    SELECT user_id, d AS work_date, o AS in_ts, CAST(NULL AS TIMESTAMP) AS out_ts
    FROM (SELECT user_id, d, unnest(open) AS o FROM last_state)
),
ordered AS (
    SELECT *,
           lead(in_ts) OVER (PARTITION BY user_id ORDER BY COALESCE(in_ts, out_ts), in_ts IS NOT NULL) AS next_in,
           lead(out_ts) OVER (PARTITION BY user_id ORDER BY COALESCE(in_ts, out_ts), in_ts IS NOT NULL) AS next_out,
           lead(work_date) OVER (PARTITION BY user_id ORDER BY COALESCE(in_ts, out_ts), in_ts IS NOT NULL) AS next_date
    FROM pairs
),
timed AS (
    SELECT *,
           CASE WHEN in_ts IS NOT NULL AND out_ts IS NOT NULL
                     THEN (hour(out_ts) * 60 + minute(out_ts)) - (hour(in_ts) * 60 + minute(in_ts))
                WHEN in_ts IS NOT NULL AND next_in IS NULL AND next_out IS NOT NULL
                     AND next_date = work_date + 1
                     THEN 1440 - (hour(in_ts) * 60 + minute(in_ts)) + hour(next_out) * 60 + minute(next_out)
           END AS m
    FROM ordered
)
SELECT user_id, work_date, in_ts, out_ts,
       CASE WHEN m IS NOT NULL THEN printf('%02d:%02d', m // 60, m % 60) END AS duration,
       EXISTS (SELECT 1 FROM extra x WHERE x.user_id = timed.user_id AND (x.io_type = 0 AND x.ts = in_ts OR x.io_type = 1 AND x.ts = out_ts)) AS corrected
FROM timed
