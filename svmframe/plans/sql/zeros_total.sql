SELECT count(*)::BIGINT AS rows, coalesce(sum(size - len(list_filter(vals, lambda x: x <> 0))), 0)::BIGINT AS zeros FROM url_vectors
