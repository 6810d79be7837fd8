WITH l AS (SELECT path, line_no, string_split_regex(trim(regexp_replace(line, '[ \r]+$', '')), ' +') AS toks FROM diff_lines
           WHERE trim(regexp_replace(line, '[ \r]+$', '')) <> ''),
p AS (SELECT path, line_no, TRY_CAST(toks[1] AS DOUBLE) AS lbl,
             sqrt(list_sum(list_transform(toks[2:], lambda t: pow(TRY_CAST(regexp_extract(t, '([^:]*)$', 1) AS DOUBLE), 2)))) AS d FROM l),
r AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY round(d, 9), line_no) AS rk FROM p),
v AS (SELECT path, CASE WHEN avg(lbl) > 0.5 THEN 1.0 ELSE 0.0 END AS prediction FROM r WHERE rk <= 5 GROUP BY path)
SELECT t.test_id, t.label, v.prediction FROM diff_tests t LEFT JOIN v USING (path)
