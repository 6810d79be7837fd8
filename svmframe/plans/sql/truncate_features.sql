SELECT row_id, label, least(size, 1615981) AS size,
       [e[1] FOR e IN list_zip(indices, vals) IF e[1] < 1615981] AS indices,
       [e[2] FOR e IN list_zip(indices, vals) IF e[1] < 1615981] AS vals
FROM url_vectors
