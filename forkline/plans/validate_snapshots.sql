-- Status of every raw snapshot document: ok, null, malformed or empty.
WITH d AS (
    SELECT path, body, trim(body) AS t,
           CASE WHEN json_valid(body) THEN json_type(body::JSON) END AS jt
    FROM snapshot_docs
),
s AS (
    SELECT path,
           CASE WHEN t = 'null' THEN 'null'
                WHEN body IS NULL OR t = '' OR jt IS NULL OR jt <> 'OBJECT' THEN 'malformed'
                WHEN json_type(body::JSON, '$.PluginDescriptions') IS DISTINCT FROM 'ARRAY'
                     OR json_array_length(body::JSON, '$.PluginDescriptions') = 0 THEN 'empty'
                ELSE 'ok' END AS status,
           body
    FROM d
)
SELECT path, status,
       CAST(CASE WHEN status = 'ok' THEN json_array_length(body::JSON, '$.PluginDescriptions') ELSE 0 END AS INTEGER)
           AS plugin_count
FROM s
