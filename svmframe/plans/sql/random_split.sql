SELECT row_id, CASE WHEN (('0x' || left(md5('1234:' || row_id::VARCHAR), 8))::UBIGINT / 4294967296.0 < 0.7) THEN 'train' ELSE 'test' END AS split FROM url_vectors
