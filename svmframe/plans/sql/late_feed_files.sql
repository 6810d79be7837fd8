SELECT path, TRY_CAST(regexp_extract(path, 'day_([0-9]+)', 1) AS INTEGER) AS day, min(landed_at) AS first_landed,
       count(DISTINCT landed_at)::BIGINT AS deliveries, count(DISTINCT line_no)::BIGINT AS lines,
       date_diff('day', DATE '2026-03-02' + TRY_CAST(regexp_extract(path, 'day_([0-9]+)', 1) AS INTEGER),
                 (min(landed_at) AT TIME ZONE 'UTC')::DATE)::INTEGER AS lag_days,
       date_diff('day', DATE '2026-03-02' + TRY_CAST(regexp_extract(path, 'day_([0-9]+)', 1) AS INTEGER),
                 (min(landed_at) AT TIME ZONE 'UTC')::DATE) > 1 AS late
FROM svm_lines GROUP BY path
