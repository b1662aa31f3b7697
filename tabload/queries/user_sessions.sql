-- Sessions of each subscriber: records with no pause of more than 30 minutes between them.
WITH s AS (
  SELECT load_no, CASE WHEN line <> '' AND rtrim(line, chr(9)) = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM log_lines
), records AS (
  SELECT DISTINCT f[1:7] AS f FROM s WHERE len(f) >= 7
), timed AS (
  SELECT f[2] AS userID, f[6] AS up, f[7] AS down,
         CASE WHEN regexp_full_match(f[1], '[0-9]{13}') THEN make_timestamp((f[1]::BIGINT // 1000 + 28800) * 1000000)
              WHEN regexp_matches(f[1], '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(replace(f[1][1:19], 'T', ' ') AS TIMESTAMP) END AS t
  FROM records
), marked AS (
  SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY userID ORDER BY t) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts FROM timed WHERE t IS NOT NULL
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY userID ORDER BY t RANGE UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT userID, min(t) AS session_start, max(t) AS session_end, count(*) AS n_records,
       coalesce(sum(CASE WHEN regexp_full_match(up, '[0-9]{1,20}') THEN up::DECIMAL(38, 0) END), 0) AS upload_total,
       coalesce(sum(CASE WHEN regexp_full_match(down, '[0-9]{1,20}') THEN down::DECIMAL(38, 0) END), 0) AS download_total
FROM numbered GROUP BY userID, session
