-- Records whose host name contains a watched substring, per watchlist entry.
WITH s AS (
  SELECT file_path, line_no, CASE WHEN line <> '' AND rtrim(line, chr(9)) = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM log_lines
)
SELECT w.watch_id, s.file_path, s.line_no, s.f[4] AS hostName
FROM s JOIN host_watchlist w ON contains(s.f[4], w.needle)
WHERE len(s.f) >= 7
