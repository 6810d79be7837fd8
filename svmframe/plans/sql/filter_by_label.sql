SELECT row_id, label, day FROM url_vectors WHERE label = 1.0
