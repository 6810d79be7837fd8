WITH w AS (SELECT max(size) AS w, count(*) AS n FROM url_vectors),
used AS (SELECT f, count(*) AS u FROM (SELECT unnest(indices) AS f, unnest(vals) AS x FROM url_vectors) WHERE x <> 0 GROUP BY f),
k AS (SELECT DISTINCT feature FROM feature_kinds)
SELECT (r.range + 1)::INTEGER AS feature, CASE WHEN k.feature IS NULL THEN 'binary' ELSE 'real' END AS kind,
       (w.n - coalesce(used.u, 0))::BIGINT AS zeros
FROM w, range(0, (SELECT w FROM w)) r LEFT JOIN used ON used.f = r.range LEFT JOIN k ON k.feature = r.range + 1
