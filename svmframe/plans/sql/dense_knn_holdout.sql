WITH dl AS (SELECT path, line_no, list_transform(string_split(regexp_replace(line, '[ \r]+$', ''), ','), lambda f: trim(f)) AS fl
       FROM dense_lines WHERE regexp_replace(line, '[ \r]+$', '') <> ''),
dv AS (SELECT path, line_no, list_transform(fl[1:76], lambda f: f::DOUBLE) AS features, fl[77]::DOUBLE AS label FROM dl
       WHERE len(fl) = 77 AND len(list_filter(fl, lambda f: NOT regexp_matches(f, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'))) = 0),
hs AS (SELECT *, row_number() OVER (ORDER BY ('0x' || left(md5('1234:' || path || ':' || line_no::VARCHAR), 8))::UBIGINT, path, line_no) AS hpos,
             count(*) OVER () AS n FROM dv),
hsplit AS (SELECT *, CASE WHEN hpos <= ceil(0.25 * n) THEN 'test' ELSE 'train' END AS split FROM hs),
num AS (SELECT row_number() OVER (ORDER BY path, line_no) AS row_id, * FROM hsplit),
nz AS (SELECT row_id, f, x FROM (SELECT row_id, unnest(range(0, 76)) AS f, unnest(features) AS x FROM num) WHERE x <> 0),
qs AS (SELECT row_id FROM num), ts AS (SELECT row_id, label FROM num WHERE split = 'train'),
pairs AS (SELECT qs.row_id AS qid, ts.row_id AS tid, ts.label AS tlabel FROM qs, ts),
qc AS (SELECT p.qid, p.tid, n.f, n.x FROM pairs p JOIN nz n ON n.row_id = p.qid),
tc AS (SELECT p.qid, p.tid, n.f, -n.x AS x FROM pairs p JOIN nz n ON n.row_id = p.tid),
diff AS (SELECT qid, tid, f, sum(x) AS dx FROM (SELECT * FROM qc UNION ALL SELECT * FROM tc) GROUP BY qid, tid, f),
dist AS (SELECT p.qid, p.tid, p.tlabel, sqrt(coalesce(sum(dx * dx), 0.0)) AS d FROM pairs p LEFT JOIN diff USING (qid, tid) GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY qid ORDER BY round(d, 9), tid) AS rnk FROM dist),
votes AS (SELECT qid, tlabel, count(*) AS n FROM ranked WHERE rnk <= 3 GROUP BY qid, tlabel),
pred AS (SELECT qid, arg_min(tlabel, (-n, tlabel)) AS prediction FROM votes GROUP BY qid)
SELECT num.path, num.line_no, num.label, pred.prediction FROM num LEFT JOIN pred ON pred.qid = num.row_id WHERE num.split = 'test'
