WITH d AS (SELECT d.doc_id, l.quality, d.text FROM documents d JOIN labels l USING (doc_id)),
t AS (SELECT doc_id, quality, coalesce(regexp_extract_all(text, '[A-Za-z0-9]+'), []) AS toks FROM d)
SELECT doc_id, quality::DOUBLE AS label, 3231961 AS size,
       list_sort(list_distinct(list_transform(toks, lambda x: ((('0x' || left(md5(x), 8))::UBIGINT % 3231961)::INTEGER)))) AS indices,
       list_transform(list_distinct(list_transform(toks, lambda x: ((('0x' || left(md5(x), 8))::UBIGINT % 3231961)::INTEGER))), lambda y: 1.0) AS vals
FROM t
