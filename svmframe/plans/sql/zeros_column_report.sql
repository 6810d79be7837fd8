WITH w AS (SELECT max(size) AS w, count(*) AS n FROM url_vectors),
used AS (SELECT f, count(*) AS u FROM (SELECT unnest(indices) AS f, unnest(vals) AS x FROM url_vectors) WHERE x <> 0 GROUP BY f)
SELECT r.range::INTEGER AS feature, (w.n - coalesce(used.u, 0))::BIGINT AS zeros
FROM w, range(0, (SELECT w FROM w), 10000) r LEFT JOIN used ON used.f = r.range
