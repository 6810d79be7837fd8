WITH k AS (SELECT DISTINCT feature FROM feature_kinds),
c AS (SELECT day, f + 1 AS feature, x FROM (SELECT day, unnest(indices) AS f, unnest(vals) AS x FROM url_vectors) WHERE x <> 0)
SELECT c.feature::INTEGER AS feature, c.day, count(*)::BIGINT AS nonzero_rows, avg(c.x) AS mean_value, max(c.x) AS max_value
FROM c SEMI JOIN k USING (feature) GROUP BY c.feature, c.day
