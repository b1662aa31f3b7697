-- Keys whose row differs between the table after load 10 and after load 30.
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
), a AS (
  SELECT row_key, {'userID': userID, 'serverIP': serverIP, 'hostName': hostName, 'spName': spName, 'uploadTraffic': uploadTraffic, 'downloadTraffic': downloadTraffic} AS cells FROM states WHERE load_no <= 10 QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY load_no DESC) = 1
), b AS (
  SELECT row_key, {'userID': userID, 'serverIP': serverIP, 'hostName': hostName, 'spName': spName, 'uploadTraffic': uploadTraffic, 'downloadTraffic': downloadTraffic} AS cells FROM states WHERE load_no <= 30 QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY load_no DESC) = 1
)
SELECT row_key, CASE WHEN a.cells IS NULL THEN 'added' WHEN b.cells IS NULL THEN 'removed' ELSE 'changed' END AS change, b.cells.userID AS userID, b.cells.serverIP AS serverIP, b.cells.hostName AS hostName, b.cells.spName AS spName, b.cells.uploadTraffic AS uploadTraffic, b.cells.downloadTraffic AS downloadTraffic
FROM a FULL JOIN b USING (row_key) WHERE a.cells IS DISTINCT FROM b.cells
