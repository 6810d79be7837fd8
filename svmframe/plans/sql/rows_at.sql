SELECT pos, row_id, label FROM (SELECT (row_number() OVER (ORDER BY row_id) - 1)::BIGINT AS pos, row_id, label FROM url_vectors)
WHERE pos IN (0, 1, 2)
