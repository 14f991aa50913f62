-- Every minute of every stay listed, and different ones counted.
WITH RECURSIVE p AS (
    SELECT DISTINCT user_id, ts, io_type FROM punches WHERE processed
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
),
stay AS (
    SELECT user_id, work_date, date_trunc('minute', in_ts) AS s, date_trunc('minute', in_ts) + m * INTERVAL 1 MINUTE AS e
    FROM timed WHERE m > 0
),
clocked AS (
    SELECT user_id, work_date, count(DISTINCT t) AS c
    FROM (SELECT user_id, work_date, unnest(generate_series(s, e - INTERVAL 1 MINUTE, INTERVAL 1 MINUTE)) AS t FROM stay) GROUP BY ALL
),
booked AS (
    SELECT user_id, work_date, COALESCE(sum(minutes), 0) AS b FROM job_time GROUP BY ALL
)
SELECT user_id, work_date, COALESCE(c, 0) AS clocked_minutes, CAST(COALESCE(b, 0) AS BIGINT) AS booked_minutes,
       CAST(COALESCE(b, 0) - COALESCE(c, 0) AS BIGINT) AS difference
FROM clocked FULL JOIN booked USING (user_id, work_date)
