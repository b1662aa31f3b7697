-- Every table version, with the rows and cells of the three newest, which are kept.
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
), versions AS (
  SELECT 0 AS table_version, 0 AS load_no UNION ALL SELECT table_version, load_no FROM good
), kept AS (
  SELECT * FROM versions ORDER BY table_version DESC LIMIT 3
), rows AS (
  SELECT k.table_version, s.* FROM kept k JOIN states s ON s.load_no <= k.load_no
  QUALIFY row_number() OVER (PARTITION BY k.table_version, row_key ORDER BY s.load_no DESC) = 1
), counts AS (
  SELECT table_version, count(*) AS n_rows,
         count(userID) + count(serverIP) + count(hostName) + count(spName) + count(uploadTraffic) + count(downloadTraffic) + count(tags.label) + count(tags.source) AS n_cells
  FROM rows LEFT JOIN keyed_rows USING (row_key) GROUP BY table_version
)
SELECT v.table_version, k.table_version IS NOT NULL AS kept, CASE WHEN kept THEN coalesce(n_rows, 0) END AS n_rows, CASE WHEN kept THEN coalesce(n_cells, 0) END AS n_cells
FROM versions v LEFT JOIN kept k USING (table_version) LEFT JOIN counts c USING (table_version)
