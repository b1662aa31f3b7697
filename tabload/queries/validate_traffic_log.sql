-- Per file: lines and the defects that would fail its load.
WITH s AS (
  SELECT file_path, load_no, CASE WHEN line <> '' AND rtrim(line, chr(9)) = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM log_lines
), d AS (
  SELECT file_path, load_no,
         CASE WHEN len(f) < 7 THEN 1 ELSE 0 END AS short,
         CASE WHEN len(f) >= 7 AND f[1] = '' THEN 1 ELSE 0 END AS empty_key,
         CASE WHEN len(f) >= 7 AND strlen(f[1]) > 32767 THEN 1 ELSE 0 END AS long_key
  FROM s
)
SELECT file_path, min(load_no) AS load_no, count(*) AS n_lines,
       CAST(sum(short) AS BIGINT) AS n_short, CAST(sum(empty_key) AS BIGINT) AS n_empty_key,
       CAST(sum(long_key) AS BIGINT) AS n_long_key,
       sum(short) + sum(empty_key) + sum(long_key) = 0 AS ok
FROM d
GROUP BY file_path
