-- Per service provider, the ten hosts that reach the most subscribers.
WITH s AS (
  SELECT load_no, CASE WHEN line <> '' AND rtrim(line, chr(9)) = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM log_lines
), hosts AS (
  SELECT trim(f[5], ' ') AS spName, lower(f[4]) AS hostName, count(DISTINCT f[2]) FILTER (f[2] <> '') AS n_users FROM s WHERE len(f) >= 7 GROUP BY ALL
)
SELECT spName, row_number() OVER (PARTITION BY spName ORDER BY n_users DESC, hostName)::INTEGER AS host_rank, hostName, n_users
FROM hosts QUALIFY host_rank <= 10
