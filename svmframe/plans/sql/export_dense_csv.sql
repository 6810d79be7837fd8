SELECT row_id, [coalesce(list_extract(vals, list_position(indices, j::INTEGER)), 0.0) FOR j IN range(0, 76)] AS features, label FROM url_vectors
