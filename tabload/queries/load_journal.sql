-- Each load that succeeds, the table version it produces, and the rows of that version.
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
)
SELECT load_no, table_version, (SELECT count(*) FROM firsts WHERE first_load <= good.load_no) AS n_rows FROM good
