WITH k AS (SELECT DISTINCT feature FROM feature_kinds),
c AS (SELECT f + 1 AS feature, x FROM (SELECT unnest(indices) AS f, unnest(vals) AS x FROM url_vectors) WHERE x <> 0)
SELECT k.feature, count(c.x)::BIGINT AS nonzero_rows, min(c.x) AS min_value, max(c.x) AS max_value, avg(c.x) AS mean_value,
       count(*) FILTER (WHERE c.x > 1)::BIGINT AS above_one, count(*) FILTER (WHERE c.x < 0)::BIGINT AS negative
FROM k LEFT JOIN c USING (feature) GROUP BY k.feature
