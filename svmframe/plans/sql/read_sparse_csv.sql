WITH sl AS (SELECT path, line_no, regexp_replace(line, '[ \r]*,?[ \r]*$', '') AS txt FROM sparse_csv_lines),
fl AS (SELECT path, line_no, list_transform(string_split(txt, ','), lambda f: trim(f)) AS fs FROM sl WHERE txt <> ''),
tk AS (SELECT path, line_no, unnest(fs[2:]) AS tok, unnest(range(1, len(fs))) AS pos FROM fl),
tp AS (SELECT path, line_no, pos, regexp_matches(tok, '^[+-]?[0-9]+:[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS ok,
              TRY_CAST(regexp_extract(tok, '^([+-]?[0-9]+):', 1) AS BIGINT) AS i, TRY_CAST(regexp_extract(tok, ':([^:]*)$', 1) AS DOUBLE) AS v FROM tk),
tf AS (SELECT *, CASE WHEN NOT ok THEN 1 WHEN i IS NULL OR i < 1 THEN 2
                      WHEN pos > 1 AND i <= lag(i) OVER (PARTITION BY path, line_no ORDER BY pos) THEN 3 ELSE 0 END AS code FROM tp),
bad AS (SELECT DISTINCT path, line_no FROM tf WHERE code > 0),
good AS (SELECT fl.* FROM fl ANTI JOIN bad USING (path, line_no) WHERE regexp_matches(fl.fs[1], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')),
agg AS (SELECT path, line_no, coalesce(list(i - 1 ORDER BY pos) FILTER (WHERE v <> 0), []) AS indices,
               coalesce(list(v ORDER BY pos) FILTER (WHERE v <> 0), []) AS vals, max(i) AS mi FROM tf GROUP BY path, line_no),
w AS (SELECT coalesce(max(agg.mi), 0) AS w FROM good JOIN agg USING (path, line_no))
SELECT g.path, g.line_no, TRY_CAST(g.fs[1] AS DOUBLE) AS label, (SELECT w FROM w)::INTEGER AS size,
       coalesce(agg.indices, [])::INTEGER[] AS indices, coalesce(agg.vals, []) AS vals
FROM good g LEFT JOIN agg USING (path, line_no)
