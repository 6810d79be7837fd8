SELECT path, rank::INTEGER AS rank, line FROM (
  SELECT path, line, row_number() OVER (PARTITION BY path ORDER BY line, line_no) AS rank FROM diff_lines)
WHERE rank <= 5
