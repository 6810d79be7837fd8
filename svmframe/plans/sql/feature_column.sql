SELECT row_id, coalesce(list_extract(vals, list_position(indices, 0)), 0.0)::DOUBLE AS value FROM url_vectors
