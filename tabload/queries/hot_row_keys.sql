-- Per load and field, the values that at least 1% of its records share.
WITH s AS (
  SELECT load_no, CASE WHEN line <> '' AND rtrim(line, chr(9)) = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM log_lines
), fields AS (
  SELECT load_no, unnest(['time', 'userID', 'serverIP', 'hostName', 'spName', 'uploadTraffic', 'downloadTraffic']) AS key_field, unnest(f[1:7]) AS row_key FROM s WHERE len(f) >= 7
), totals AS (
  SELECT load_no, count(*) AS n FROM s WHERE len(f) >= 7 GROUP BY load_no
)
SELECT load_no, key_field, row_key, count(*) AS n_records, count(*) / any_value(n) AS share
FROM fields JOIN totals USING (load_no) GROUP BY load_no, key_field, row_key HAVING 100 * count(*) >= any_value(n)
