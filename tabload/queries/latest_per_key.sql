-- Per row key, the cells of the last loadable record over all loads.
WITH s AS (
  SELECT load_no, file_path, line_no, CASE WHEN line <> '' AND rtrim(line, chr(9)) = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM log_lines
)
SELECT f[1] AS row_key, f[2] AS userID, f[3] AS serverIP, f[4] AS hostName, f[5] AS spName,
       f[6] AS uploadTraffic, f[7] AS downloadTraffic
FROM s
WHERE len(f) >= 7 AND f[1] <> '' AND strlen(f[1]) <= 32767
QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY load_no DESC, file_path DESC, line_no DESC) = 1
