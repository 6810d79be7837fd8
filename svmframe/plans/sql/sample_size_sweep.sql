WITH sizes AS (SELECT unnest([10, 30, 50, 70, 100]) AS g),
byrank AS (SELECT row_id, label, indices, vals, row_number() OVER (PARTITION BY label ORDER BY row_id) AS rn FROM url_vectors),
sample AS (SELECT sizes.g, r.* FROM sizes JOIN byrank r ON r.rn <= sizes.g),
cells AS (SELECT s.g, s.row_id, c.f, c.x FROM sample s, LATERAL (SELECT unnest(s.indices) AS f, unnest(s.vals) AS x) c),
mx AS (SELECT g, f, max(abs(x)) AS m FROM cells GROUP BY g, f),
nz AS (SELECT c.g, c.row_id, c.f, c.x / mx.m AS x FROM cells c JOIN mx USING (g, f) WHERE c.x <> 0),
tag AS (SELECT g, row_id, label, (('0x' || left(md5('1234:' || row_id::VARCHAR), 8))::UBIGINT / 4294967296.0 < 0.7) AS is_train FROM sample),
qs AS (SELECT g, row_id FROM tag WHERE NOT is_train), ts AS (SELECT g, row_id, label FROM tag WHERE is_train),
pairs AS (SELECT qs.g, qs.row_id AS qid, ts.row_id AS tid, ts.label AS tlabel FROM qs JOIN ts ON qs.g = ts.g),
qc AS (SELECT p.g, p.qid, p.tid, n.f, n.x FROM pairs p JOIN nz n ON n.g = p.g AND n.row_id = p.qid),
tc AS (SELECT p.g, p.qid, p.tid, n.f, -n.x AS x FROM pairs p JOIN nz n ON n.g = p.g AND n.row_id = p.tid),
diff AS (SELECT g, qid, tid, f, sum(x) AS dx FROM (SELECT * FROM qc UNION ALL SELECT * FROM tc) GROUP BY g, qid, tid, f),
dist AS (SELECT p.g, p.qid, p.tid, p.tlabel, sqrt(coalesce(sum(dx * dx), 0.0)) AS d
         FROM pairs p LEFT JOIN diff USING (g, qid, tid) GROUP BY p.g, p.qid, p.tid, p.tlabel),
ranked AS (SELECT *, row_number() OVER (PARTITION BY g, qid ORDER BY round(d, 9), tid) AS rnk FROM dist WHERE d > 0),
votes AS (SELECT g, qid, tlabel, count(*) AS n FROM ranked WHERE rnk <= 7 GROUP BY g, qid, tlabel),
pred AS (SELECT g, qid, arg_min(tlabel, (-n, tlabel)) AS prediction FROM votes GROUP BY g, qid),
score AS (SELECT tag.g, count(*) FILTER (WHERE pred.prediction = tag.label) AS correct, count(*) AS total
          FROM tag LEFT JOIN pred ON pred.g = tag.g AND pred.qid = tag.row_id WHERE NOT tag.is_train GROUP BY tag.g)
, cnt AS (SELECT g, count(*) AS n_rows FROM sample GROUP BY g)
SELECT sizes.g::INTEGER AS n, coalesce(cnt.n_rows, 0)::BIGINT AS rows, coalesce(score.correct, 0)::BIGINT AS correct,
       coalesce(score.total, 0)::BIGINT AS total,
       CASE WHEN coalesce(score.total, 0) = 0 THEN NULL ELSE score.correct / score.total END AS accuracy
FROM sizes LEFT JOIN score USING (g) LEFT JOIN cnt USING (g)
