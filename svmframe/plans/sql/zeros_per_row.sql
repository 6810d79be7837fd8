SELECT row_id, (size - len(list_filter(vals, lambda x: x <> 0)))::BIGINT AS zeros FROM url_vectors
