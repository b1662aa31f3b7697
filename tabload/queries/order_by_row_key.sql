-- Every stored row key with its position in byte order.
SELECT row_key, row_number() OVER (ORDER BY row_key) - 1 AS key_rank
FROM keyed_rows
