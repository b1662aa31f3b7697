-- Every line with seven or more fields as a named record.
WITH s AS (
  SELECT load_no, file_path, line_no, CASE WHEN line <> '' AND rtrim(line, chr(9)) = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM log_lines
)
SELECT load_no, file_path, line_no,
       f[1] AS time, f[2] AS userID, f[3] AS serverIP, f[4] AS hostName,
       f[5] AS spName, f[6] AS uploadTraffic, f[7] AS downloadTraffic
FROM s
WHERE len(f) >= 7
