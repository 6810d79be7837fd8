SELECT row_id, label, day FROM url_vectors QUALIFY row_number() OVER (PARTITION BY label ORDER BY row_id) <= 10
