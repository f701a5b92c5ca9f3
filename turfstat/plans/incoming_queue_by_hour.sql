-- Hourly queue load of the incoming group
WITH u AS (
    SELECT DISTINCT ON (snapshot_id) snapshot_id, fetched_at, status_code, body
    FROM call_snapshots ORDER BY snapshot_id
), ok AS (
    SELECT snapshot_id, fetched_at, body, json_array_length(body, '$.content') AS groups
    FROM u
    WHERE status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.content') = 'ARRAY'
), g AS (
    SELECT snapshot_id, i, lower(json_extract_string(body, '$.content[' || i || '].grp_name')) = 'incoming' AS inc
    FROM (SELECT snapshot_id, body, unnest(range(CAST(groups AS BIGINT))) AS i FROM ok)
), parsed AS (
    SELECT ok.snapshot_id, ok.fetched_at, ok.body, CAST(ok.groups AS BIGINT) AS groups,
           CAST(count(CASE WHEN g.inc THEN 1 END) AS BIGINT) AS incoming_groups,
           CAST(min(CASE WHEN g.inc THEN g.i END) AS BIGINT) AS first_incoming_pos
    FROM ok LEFT JOIN g ON ok.snapshot_id = g.snapshot_id
    GROUP BY ok.snapshot_id, ok.fetched_at, ok.body, ok.groups
), grp AS (
    SELECT snapshot_id, fetched_at, json_extract(body, '$.content[' || first_incoming_pos || ']') AS grp
    FROM parsed WHERE first_incoming_pos IS NOT NULL
), s AS (
    SELECT fetched_at,
           TRY_CAST(json_extract_string(grp, '$.grp_stats[0].grp_queue_calls') AS BIGINT) AS q,
           TRY_CAST(json_extract_string(grp, '$.grp_stats[0].grp_calls_abandoned') AS BIGINT) AS ab
    FROM grp
)
SELECT date_trunc('hour', fetched_at) AS hour, CAST(count(*) AS BIGINT) AS snapshots, max(q) AS max_queue_calls,
       avg(q) AS avg_queue_calls, max(ab) AS max_abandoned
FROM s GROUP BY 1
