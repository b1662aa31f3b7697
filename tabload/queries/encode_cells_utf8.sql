-- Every non-null stored cell as UTF-8 bytes.
WITH loaded AS (
  SELECT row_key,
         struct_extract(colfamily, 'userID') AS userID, struct_extract(colfamily, 'serverIP') AS serverIP,
         struct_extract(colfamily, 'hostName') AS hostName, struct_extract(colfamily, 'spName') AS spName,
         struct_extract(colfamily, 'uploadTraffic') AS uploadTraffic,
         struct_extract(colfamily, 'downloadTraffic') AS downloadTraffic,
         struct_extract(tags, 'label') AS tags_label, struct_extract(tags, 'source') AS tags_source
  FROM keyed_rows
), cells AS (
  SELECT row_key, 'colfamily' AS family, 'userID' AS qualifier, userID AS value FROM loaded
  UNION ALL SELECT row_key, 'colfamily', 'serverIP', serverIP FROM loaded
  UNION ALL SELECT row_key, 'colfamily', 'hostName', hostName FROM loaded
  UNION ALL SELECT row_key, 'colfamily', 'spName', spName FROM loaded
  UNION ALL SELECT row_key, 'colfamily', 'uploadTraffic', uploadTraffic FROM loaded
  UNION ALL SELECT row_key, 'colfamily', 'downloadTraffic', downloadTraffic FROM loaded
  UNION ALL SELECT row_key, 'tags', 'label', tags_label FROM loaded
  UNION ALL SELECT row_key, 'tags', 'source', tags_source FROM loaded
)
SELECT encode(row_key) AS row_key, encode(family) AS family, encode(qualifier) AS qualifier, encode(value) AS value
FROM cells WHERE value IS NOT NULL
