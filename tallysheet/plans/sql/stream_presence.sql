-- The latest processed punch of each known worker; at equal times the IN, whose io_type is lower, counts.
SELECT w.user_id, w.name, w.branch_id, p.ts AS last_ts, p.io_type = 0 AS on_site
FROM workers w JOIN punches p ON p.user_id = w.user_id AND p.processed
QUALIFY row_number() OVER (PARTITION BY w.user_id ORDER BY p.ts DESC, p.io_type) = 1
