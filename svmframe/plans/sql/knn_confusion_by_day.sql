WITH cells AS (SELECT row_id, unnest(indices) AS f, unnest(vals) AS x FROM url_vectors),
mx AS (SELECT f, max(abs(x)) AS m FROM cells GROUP BY f),
sc AS (SELECT c.row_id, c.f, c.x / mx.m AS x FROM cells c JOIN mx USING (f) WHERE c.x <> 0),
nz AS (SELECT * FROM sc),
tag AS (SELECT row_id, label, (('0x' || left(md5('1234:' || row_id::VARCHAR), 8))::UBIGINT / 4294967296.0 < 0.7) AS is_train FROM url_vectors),
qs AS (SELECT row_id FROM tag WHERE NOT is_train), ts AS (SELECT row_id, label FROM tag WHERE is_train),
pairs AS (SELECT qs.row_id AS qid, ts.row_id AS tid, ts.label AS tlabel FROM qs, ts),
qc AS (SELECT p.qid, p.tid, n.f, n.x FROM pairs p JOIN nz n ON n.row_id = p.qid),
tc AS (SELECT p.qid, p.tid, n.f, -n.x AS x FROM pairs p JOIN nz n ON n.row_id = p.tid),
diff AS (SELECT qid, tid, f, sum(x) AS dx FROM (SELECT * FROM qc UNION ALL SELECT * FROM tc) GROUP BY qid, tid, f),
dist AS (SELECT p.qid, p.tid, p.tlabel, sqrt(coalesce(sum(dx * dx), 0.0)) AS d
         FROM pairs p LEFT JOIN diff USING (qid, tid) GROUP BY p.qid, p.tid, p.tlabel),
ranked AS (SELECT *, row_number() OVER (PARTITION BY qid ORDER BY round(d, 9), tid) AS rnk FROM dist WHERE d > 0),
nb AS (SELECT * FROM ranked WHERE rnk <= 7),
votes AS (SELECT qid, tlabel, count(*) AS n FROM nb GROUP BY qid, tlabel),
pred AS (SELECT qid, arg_min(tlabel, (-n, tlabel)) AS prediction FROM votes GROUP BY qid)
, pr AS (SELECT tag.row_id, tag.label, pred.prediction, u.day FROM tag LEFT JOIN pred ON pred.qid = tag.row_id
           JOIN url_vectors u ON u.row_id = tag.row_id WHERE NOT tag.is_train),
cls AS (SELECT DISTINCT day, label AS c FROM pr UNION SELECT DISTINCT day, prediction AS c FROM pr WHERE prediction IS NOT NULL),
cnt AS (SELECT day, label, prediction, count(*) AS n FROM pr WHERE prediction IS NOT NULL GROUP BY ALL)
SELECT a.day, a.c AS label, b.c AS prediction, coalesce(cnt.n, 0)::BIGINT AS n
FROM cls a JOIN cls b ON a.day = b.day LEFT JOIN cnt ON cnt.day = a.day AND cnt.label = a.c AND cnt.prediction = b.c
