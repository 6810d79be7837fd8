WITH t AS (SELECT size, (('0x' || left(md5('1234:' || row_id::VARCHAR), 8))::UBIGINT / 4294967296.0 < 0.7) AS tr FROM url_vectors)
SELECT 'all' AS split, count(*)::BIGINT AS rows, max(size)::INTEGER AS width FROM t
UNION ALL SELECT 'train', count(*) FILTER (WHERE tr)::BIGINT, max(size) FILTER (WHERE tr)::INTEGER FROM t
UNION ALL SELECT 'test', count(*) FILTER (WHERE NOT tr)::BIGINT, max(size) FILTER (WHERE NOT tr)::INTEGER FROM t
