WITH nz AS (SELECT row_id, unnest(indices) AS f, unnest(vals) AS x FROM url_vectors),
q AS (SELECT f, x FROM nz WHERE row_id = (SELECT min(row_id) FROM url_vectors) AND x <> 0),
t AS (SELECT row_id, f, x FROM nz WHERE x <> 0),
u AS (SELECT r.row_id, q.f, q.x FROM url_vectors r, q UNION ALL SELECT row_id, f, -x FROM t),
dd AS (SELECT row_id, f, sum(x) AS dx FROM u GROUP BY row_id, f)
SELECT r.row_id, sqrt(coalesce(sum(dx * dx), 0.0)) AS distance FROM url_vectors r LEFT JOIN dd USING (row_id) GROUP BY r.row_id
