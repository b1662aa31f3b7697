-- Each key that load 12 wrote, with its cells once that load is taken back.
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
), states AS (
  SELECT load_no, row_key, userID, serverIP, hostName, spName, uploadTraffic, downloadTraffic FROM w
  UNION ALL BY NAME SELECT 0 AS load_no, row_key, unnest(colfamily) FROM keyed_rows WHERE colfamily IS NOT NULL
  UNION ALL BY NAME SELECT 0 AS load_no, row_key FROM keyed_rows WHERE colfamily IS NULL
), left_over AS (
  SELECT * FROM states WHERE load_no <> 12 QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY load_no DESC) = 1
)
SELECT u.row_key, CASE WHEN l.load_no > 12 THEN 'kept' WHEN l.row_key IS NULL THEN 'removed' ELSE 'restored' END AS outcome,
       l.userID, l.serverIP, l.hostName, l.spName, l.uploadTraffic, l.downloadTraffic
FROM w u LEFT JOIN left_over l USING (row_key) WHERE u.load_no = 12
