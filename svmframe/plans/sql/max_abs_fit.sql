SELECT f::INTEGER AS feature, max(abs(x)) AS max_abs FROM (SELECT unnest(indices) AS f, unnest(vals) AS x FROM url_vectors) GROUP BY f
