-- Per failed load and key among its well-formed lines: how the table after all loads differs from its last record.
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
), now AS (
  SELECT * FROM states QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY load_no DESC) = 1
), lost AS (
  SELECT load_no, f[1] AS row_key, f[2:7] AS cells FROM s
  WHERE load_no NOT IN (SELECT load_no FROM good) AND len(f) >= 7 AND f[1] <> '' AND strlen(f[1]) <= 32767
  QUALIFY row_number() OVER (PARTITION BY load_no, f[1] ORDER BY file_path DESC, line_no DESC) = 1
)
SELECT l.load_no, row_key,
       CASE WHEN n.row_key IS NULL THEN 'missing' WHEN l.cells IS NOT DISTINCT FROM [userID, serverIP, hostName, spName, uploadTraffic, downloadTraffic] THEN 'same' ELSE 'different' END AS state,
       userID, serverIP, hostName, spName, uploadTraffic, downloadTraffic
FROM lost l LEFT JOIN now n USING (row_key)
