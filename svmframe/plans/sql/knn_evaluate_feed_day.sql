WITH d AS (SELECT path, line_no, min(line) AS line FROM svm_lines GROUP BY path, line_no),
t AS (SELECT *, regexp_replace(line, '[ \r]+$', '') AS txt FROM d),
k AS (SELECT *, CASE WHEN txt = '' THEN 'empty' WHEN starts_with(txt, '#') THEN 'comment' ELSE 'data' END AS kind,
             string_split(txt, ' ') AS toks FROM t),
tok AS (SELECT path, line_no, unnest(toks[2:]) AS tok, unnest(range(1, len(toks))) AS pos FROM k WHERE kind = 'data'),
tp AS (SELECT path, line_no, pos,
              regexp_matches(tok, '^[+-]?[0-9]+:[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS ok,
              TRY_CAST(regexp_extract(tok, '^([+-]?[0-9]+):', 1) AS BIGINT) AS i,
              TRY_CAST(regexp_extract(tok, ':([^:]*)$', 1) AS DOUBLE) AS v
       FROM tok),
tf AS (SELECT *, CASE WHEN NOT ok THEN 1
                      WHEN i IS NULL OR i < 1 OR i > 3231961 THEN 2
                      WHEN pos > 1 AND i <= lag(i) OVER (PARTITION BY path, line_no ORDER BY pos) THEN 3
                      ELSE 0 END AS code FROM tp),
agg AS (SELECT path, line_no,
               min(pos) FILTER (WHERE code > 0) AS first_bad,
               coalesce(list(i - 1 ORDER BY pos) FILTER (WHERE v <> 0), []) AS idx,
               coalesce(list(v ORDER BY pos) FILTER (WHERE v <> 0), []) AS vs,
               count(*) FILTER (WHERE v <> 0) AS stored,
               coalesce(max(i), 0) AS max_i
        FROM tf GROUP BY path, line_no),
fa AS (SELECT tf.path, tf.line_no, tf.code FROM tf JOIN agg ON tf.path = agg.path AND tf.line_no = agg.line_no AND tf.pos = agg.first_bad),
parsed AS (
  SELECT k.path, k.line_no, k.line, k.kind,
         CASE WHEN k.kind <> 'data' THEN NULL
              WHEN NOT regexp_matches(k.toks[1], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN 'bad_label'
              WHEN fa.code = 1 THEN 'bad_token' WHEN fa.code = 2 THEN 'bad_index' WHEN fa.code = 3 THEN 'not_ascending'
              ELSE NULL END AS reason,
         TRY_CAST(regexp_extract(k.path, 'day_([0-9]+)', 1) AS INTEGER) AS day,
         TRY_CAST(k.toks[1] AS DOUBLE) AS label,
         coalesce(agg.idx, []) AS indices, coalesce(agg.vs, []) AS vals, coalesce(agg.stored, 0) AS stored,
         coalesce(agg.max_i, 0) AS max_i
  FROM k LEFT JOIN agg ON k.path = agg.path AND k.line_no = agg.line_no
         LEFT JOIN fa ON k.path = fa.path AND k.line_no = fa.line_no),
valid AS (SELECT * FROM parsed WHERE kind = 'data' AND reason IS NULL)
, dayrows AS (SELECT path || ':' || line_no::VARCHAR AS id_text, label, indices, vals FROM valid WHERE day = 17),
numbered AS (SELECT row_number() OVER (ORDER BY id_text) AS row_id, * FROM dayrows),
cells AS (SELECT row_id, unnest(indices) AS f, unnest(vals) AS x FROM numbered),
mx AS (SELECT f, max(abs(x)) AS m FROM cells GROUP BY f),
nz AS (SELECT c.row_id, c.f, c.x / mx.m AS x FROM cells c JOIN mx USING (f) WHERE c.x <> 0),
tag AS (SELECT row_id, label, (('0x' || left(md5('1234:' || id_text::VARCHAR), 8))::UBIGINT / 4294967296.0 < 0.7) AS is_train FROM numbered),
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
SELECT count(*) FILTER (WHERE pred.prediction = tag.label)::BIGINT AS correct, count(*)::BIGINT AS total,
       CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE pred.prediction = tag.label)) / count(*) END AS accuracy
FROM tag LEFT JOIN pred ON pred.qid = tag.row_id WHERE NOT tag.is_train
