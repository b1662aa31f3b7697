-- Per load and key range that it writes to, of 64 ranges of equal size: keys written, new keys, and rows after the load.
WITH s AS (
  SELECT load_no, file_path, line_no, CASE WHEN line <> '' AND rtrim(line, chr(9)) = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM log_lines
), good AS (
  SELECT load_no, row_number() OVER (ORDER BY load_no) AS table_version
  FROM s GROUP BY load_no HAVING count_if(len(f) < 7 OR f[1] = '' OR strlen(f[1]) > 32767) = 0
), w AS (
  SELECT load_no, table_version, f[1] AS row_key, f[2] AS userID, f[3] AS serverIP, f[4] AS hostName, f[5] AS spName, f[6] AS uploadTraffic, f[7] AS downloadTraffic
  FROM s JOIN good USING (load_no)
  QUALIFY row_number() OVER (PARTITION BY load_no, f[1] ORDER BY file_path DESC, line_no DESC) = 1
), firsts AS (
  SELECT row_key, min(load_no) AS first_load FROM (SELECT row_key, load_no FROM w UNION ALL SELECT row_key, 0 FROM keyed_rows) GROUP BY row_key
), ranked AS (
  SELECT row_key, row_number() OVER (ORDER BY row_key) - 1 AS rnk, count(*) OVER () AS n FROM keyed_rows
), starts AS (
  SELECT row_key AS start_key, max(i) AS range_no FROM range(1, 65) r(i) JOIN ranked ON rnk = (i - 1) * n // 64 GROUP BY row_key
), placed AS (
  SELECT f.row_key, first_load, coalesce(range_no, 1) AS range_no FROM firsts f ASOF LEFT JOIN starts ON f.row_key >= start_key
), written AS (
  SELECT w.load_no, range_no, count(*) AS n_written, count_if(first_load = w.load_no) AS n_new FROM w JOIN placed USING (row_key) GROUP BY ALL
)
SELECT load_no, range_no::INTEGER AS range_no, n_written, n_new, (SELECT count(*) FROM placed p WHERE p.range_no = x.range_no AND first_load <= x.load_no) AS n_rows
FROM written x
