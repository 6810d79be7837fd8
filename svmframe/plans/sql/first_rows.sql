SELECT row_id, label, len(list_filter(vals, lambda x: x <> 0))::INTEGER AS nonzeros FROM url_vectors ORDER BY row_id LIMIT 20
