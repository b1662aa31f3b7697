-- Malformed lines set aside with the reason they cannot load.
WITH s AS (
  SELECT load_no, file_path, line_no, line, CASE WHEN line <> '' AND rtrim(line, chr(9)) = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM log_lines
), q AS (
  SELECT load_no, file_path, line_no, line, CAST(len(f) AS INTEGER) AS n_fields,
         CASE WHEN len(f) < 7 THEN 'short_line'
              WHEN f[1] = '' THEN 'empty_key'
              WHEN strlen(f[1]) > 32767 THEN 'key_too_long' END AS reason
  FROM s
)
SELECT * FROM q WHERE reason IS NOT NULL
