-- The stored table, flattened and unchanged.
WITH loaded AS (
  SELECT row_key,
         struct_extract(colfamily, 'userID') AS userID, struct_extract(colfamily, 'serverIP') AS serverIP,
         struct_extract(colfamily, 'hostName') AS hostName, struct_extract(colfamily, 'spName') AS spName,
         struct_extract(colfamily, 'uploadTraffic') AS uploadTraffic,
         struct_extract(colfamily, 'downloadTraffic') AS downloadTraffic,
         struct_extract(tags, 'label') AS tags_label, struct_extract(tags, 'source') AS tags_source
  FROM keyed_rows
)
SELECT * FROM loaded
