WITH dl AS (SELECT path, line_no, list_transform(string_split(regexp_replace(line, '[ \r]+$', ''), ','), lambda f: trim(f)) AS fl
       FROM dense_lines WHERE regexp_replace(line, '[ \r]+$', '') <> ''),
dv AS (SELECT path, line_no, list_transform(fl[1:76], lambda f: f::DOUBLE) AS features, fl[77]::DOUBLE AS label FROM dl
       WHERE len(fl) = 77 AND len(list_filter(fl, lambda f: NOT regexp_matches(f, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'))) = 0),
hs AS (SELECT *, row_number() OVER (ORDER BY ('0x' || left(md5('1234:' || path || ':' || line_no::VARCHAR), 8))::UBIGINT, path, line_no) AS hpos,
             count(*) OVER () AS n FROM dv),
hsplit AS (SELECT *, CASE WHEN hpos <= ceil(0.25 * n) THEN 'test' ELSE 'train' END AS split FROM hs),
SELECT path, line_no, split FROM hsplit
