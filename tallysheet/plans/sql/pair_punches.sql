-- FIFO pairing written as a recursive walk over each worker-day's punches that keeps the
-- open INs in a list.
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
)
SELECT * FROM pairs
