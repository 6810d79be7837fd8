WITH cells AS (SELECT row_id, unnest(indices) AS f, unnest(vals) AS x FROM url_vectors),
mx AS (SELECT f, max(abs(x)) AS m FROM cells GROUP BY f),
sc AS (SELECT c.row_id, c.f, c.x / mx.m AS x FROM cells c JOIN mx USING (f) WHERE c.x <> 0),
g AS (SELECT row_id, list(f ORDER BY f) AS indices, list(x ORDER BY f) AS vals FROM sc GROUP BY row_id)
SELECT u.row_id, u.label, u.size, coalesce(g.indices, [])::INTEGER[] AS indices, coalesce(g.vals, []) AS vals
FROM url_vectors u LEFT JOIN g USING (row_id)
