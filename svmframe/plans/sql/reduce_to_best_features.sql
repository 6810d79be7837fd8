WITH c AS (SELECT row_id, label, unnest(indices) AS f, unnest(vals) AS v FROM url_vectors),
s AS (SELECT * FROM c WHERE v <> 0),
classes AS (SELECT label, count(*) AS t, (SELECT count(*) FROM url_vectors) AS n FROM url_vectors GROUP BY label),
every AS (SELECT f, count(*) AS nf FROM s GROUP BY f),
joint AS (SELECT f, label, count(*) AS nfc FROM s GROUP BY f, label),
terms AS (
  SELECT e.f, coalesce(j.nfc, 0) AS a, k.t - coalesce(j.nfc, 0) AS b, k.t, k.n, e.nf
  FROM every e CROSS JOIN classes k LEFT JOIN joint j ON j.f = e.f AND j.label = k.label),
score AS (
  SELECT f, sum(CASE WHEN a > 0 THEN a / n * log2(a * n / (t * nf)) ELSE 0 END + CASE WHEN b > 0 THEN b / n * log2(b * n / (t * (n - nf))) ELSE 0 END) AS x
  FROM terms GROUP BY f),
kept AS (SELECT f FROM score ORDER BY round(x, 9) DESC, f LIMIT 100),
numbered AS (SELECT f, row_number() OVER (ORDER BY f) - 1 AS i FROM kept),
cut AS (SELECT row_id, list(i ORDER BY i) AS indices, list(v ORDER BY i) AS vals FROM s JOIN numbered USING (f) GROUP BY row_id)
SELECT u.row_id, u.label, (SELECT count(*) FROM kept)::INTEGER AS size, coalesce(cut.indices, [])::INTEGER[] AS indices, coalesce(cut.vals, []) AS vals
FROM url_vectors u LEFT JOIN cut USING (row_id)
