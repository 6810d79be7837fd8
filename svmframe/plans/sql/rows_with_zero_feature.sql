SELECT row_id, label FROM url_vectors WHERE coalesce(list_extract(vals, list_position(indices, 0)), 0.0) = 0
