-- Source URLs that are not absolute http or https addresses, with the reason.
WITH u AS (
    SELECT path, source_url, trim(source_url) AS t,
           regexp_extract(trim(source_url), '^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)', 1) AS scheme,
           regexp_extract(trim(source_url), '^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)', 2) AS authority
    FROM snapshot_docs
),
r AS (
    SELECT path, source_url,
           CASE WHEN t IS NULL OR t = '' THEN 'missing'
                WHEN scheme = '' OR regexp_replace(regexp_replace(authority, '^.*@', ''), ':[0-9]*$', '') = ''
                    THEN 'not absolute'
                WHEN lower(scheme) NOT IN ('http', 'https') THEN 'bad scheme' END AS reason
    FROM u
)
SELECT path, source_url, reason IS NULL AS valid, reason FROM r
