WITH c AS (SELECT row_id, day, label, unnest(indices) AS f, unnest(vals) AS v FROM url_vectors),
s AS (SELECT row_id, day, label, f FROM c WHERE v <> 0),
days AS (SELECT DISTINCT day FROM url_vectors),
classes AS (SELECT d.day, u.label, count(*) AS r FROM days d JOIN url_vectors u ON u.day < d.day GROUP BY ALL),
cells AS (SELECT d.day, s.label, count(*) AS n FROM days d JOIN s ON s.day < d.day GROUP BY ALL),
per_day AS (SELECT day, label, f, count(*) AS n FROM s GROUP BY ALL),
per_feature AS (SELECT d.day, p.label, p.f, sum(p.n) AS n FROM days d JOIN per_day p ON p.day < d.day GROUP BY ALL),
score AS (
  SELECT u.row_id, k.label, ln(any_value(k.r) / sum(any_value(k.r)) OVER (PARTITION BY u.row_id))
         + coalesce(sum(ln((coalesce(p.n, 0) + 1) / (coalesce(cells.n, 0) + 3231961))) FILTER (WHERE s.f IS NOT NULL), 0) AS x
  FROM url_vectors u JOIN classes k ON k.day = u.day LEFT JOIN cells ON cells.day = u.day AND cells.label = k.label
  LEFT JOIN s ON s.row_id = u.row_id LEFT JOIN per_feature p ON p.day = u.day AND p.label = k.label AND p.f = s.f
  GROUP BY u.row_id, k.label),
best AS (SELECT row_id, arg_min(label, (-round(x, 9), label)) AS prediction FROM score GROUP BY row_id),
train AS (SELECT day, sum(r)::BIGINT AS train_rows FROM classes GROUP BY day)
SELECT u.day, coalesce(any_value(t.train_rows), 0)::BIGINT AS train_rows, count(*) FILTER (WHERE b.prediction = u.label)::BIGINT AS correct,
       count(*)::BIGINT AS total, count(*) FILTER (WHERE b.prediction = u.label) / count(*) AS accuracy
FROM url_vectors u LEFT JOIN best b USING (row_id) LEFT JOIN train t ON t.day = u.day GROUP BY u.day
