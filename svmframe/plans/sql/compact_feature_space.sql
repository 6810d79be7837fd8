WITH cells AS (SELECT row_id, unnest(indices) AS f, unnest(vals) AS v FROM url_vectors),
most AS (SELECT f, max(abs(v)) AS m FROM cells GROUP BY f HAVING max(abs(v)) > 0),
scaled AS (SELECT row_id, f, v / m AS x FROM cells JOIN most USING (f) WHERE v <> 0),
columns_ AS (SELECT f, list((row_id, round(x, 9)) ORDER BY row_id) FILTER (WHERE round(x, 9) <> 0) AS c FROM scaled GROUP BY f),
groups_ AS (SELECT min(f) AS f, count(*) AS n FROM columns_ GROUP BY c),
numbered AS (SELECT f, n, row_number() OVER (ORDER BY f) - 1 AS i FROM groups_),
cut AS (SELECT row_id, list(i ORDER BY i) AS indices, list(x * sqrt(n) ORDER BY i) AS vals FROM scaled JOIN numbered USING (f) GROUP BY row_id)
SELECT u.row_id, u.label, (SELECT count(*) FROM numbered)::INTEGER AS size, coalesce(cut.indices, [])::INTEGER[] AS indices, coalesce(cut.vals, []) AS vals
FROM url_vectors u LEFT JOIN cut USING (row_id)
