-- uses: null_patterns
SELECT n_missing, n_missing / 35 AS share_missing, sum(n_rows)::BIGINT AS n_rows
FROM null_patterns
GROUP BY n_missing
