-- What each erasure request removes from the log and from the loaded table.
WITH s AS (
  SELECT load_no, file_path, line_no, CASE WHEN line <> '' AND rtrim(line, chr(9)) = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM log_lines
), st AS (
  SELECT load_no,
         sum(CASE WHEN len(f) < 7 OR f[1] = '' OR strlen(f[1]) > 32767 THEN 1 ELSE 0 END) AS n_bad
  FROM s GROUP BY load_no
), latest AS (
  SELECT f[1] AS row_key, f[2] AS userID, f[3] AS serverIP, f[4] AS hostName, f[5] AS spName,
         f[6] AS uploadTraffic, f[7] AS downloadTraffic
  FROM s JOIN st USING (load_no)
  WHERE st.n_bad = 0
  QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY s.load_no DESC, file_path DESC, line_no DESC) = 1
), loaded AS (
  SELECT coalesce(l.row_key, k.row_key) AS row_key,
         CASE WHEN l.row_key IS NOT NULL THEN l.userID ELSE struct_extract(k.colfamily, 'userID') END AS userID,
         CASE WHEN l.row_key IS NOT NULL THEN l.serverIP ELSE struct_extract(k.colfamily, 'serverIP') END AS serverIP,
         CASE WHEN l.row_key IS NOT NULL THEN l.hostName ELSE struct_extract(k.colfamily, 'hostName') END AS hostName,
         CASE WHEN l.row_key IS NOT NULL THEN l.spName ELSE struct_extract(k.colfamily, 'spName') END AS spName,
         CASE WHEN l.row_key IS NOT NULL THEN l.uploadTraffic ELSE struct_extract(k.colfamily, 'uploadTraffic') END AS uploadTraffic,
         CASE WHEN l.row_key IS NOT NULL THEN l.downloadTraffic ELSE struct_extract(k.colfamily, 'downloadTraffic') END AS downloadTraffic,
         struct_extract(k.tags, 'label') AS tags_label,
         struct_extract(k.tags, 'source') AS tags_source
  FROM latest l FULL OUTER JOIN keyed_rows k ON l.row_key = k.row_key
)
SELECT request_no,
       (SELECT count(*) FROM s WHERE trim(f[2], ' ') = trim(user_id, ' ') AND trim(user_id, ' ') <> '') AS n_lines,
       (SELECT count(*) FROM loaded WHERE trim(userID, ' ') = trim(user_id, ' ') AND trim(user_id, ' ') <> '') AS n_rows
FROM erasure_requests
