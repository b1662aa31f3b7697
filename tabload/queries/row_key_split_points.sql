-- Sixteen equal regions by key byte order: the first key of regions 2 to 16.
WITH k AS (
  SELECT row_key, row_number() OVER (ORDER BY row_key) - 1 AS rnk, count(*) OVER () AS n
  FROM keyed_rows
)
SELECT CAST(r.i AS INTEGER) AS region_no, k.row_key AS split_key
FROM range(1, 16) r(i) JOIN k ON k.rnk = floor(r.i * k.n / 16)
