WITH v AS (SELECT row_id, label, size,
       [e[1] FOR e IN list_zip(indices, vals) IF e[2] <> 0] AS i, [e[2] FOR e IN list_zip(indices, vals) IF e[2] <> 0] AS x FROM url_vectors)
SELECT min(row_id) AS first_row_id, count(*)::BIGINT AS copies, count(DISTINCT label)::BIGINT AS labels, any_value(len(i))::INTEGER AS nonzeros
FROM v GROUP BY size, i, x HAVING count(*) >= 2
