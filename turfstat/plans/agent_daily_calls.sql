-- Per agent and day, counters from that day's latest snapshot containing the agent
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
), ag AS (
    SELECT snapshot_id, fetched_at, grp, i AS agent_pos, json_extract(grp, '$.agents[' || i || ']') AS a
    FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(grp, '$.agents'), 0) AS BIGINT))) AS i FROM grp
          WHERE json_type(grp, '$.agents') = 'ARRAY')
), agent_rows AS (
    SELECT snapshot_id, CAST(agent_pos AS BIGINT) AS agent_pos,
           json_extract_string(a, '$.agt_id') AS agt_id, json_extract_string(a, '$.agt_name') AS agt_name,
           json_extract_string(a, '$.agt_presence_usr') AS agt_presence_usr,
           json_extract_string(a, '$.agt_presence_agt') AS agt_presence_agt,
           TRY_CAST(json_extract_string(a, '$.agt_calls_answered') AS BIGINT) AS agt_calls_answered,
           TRY_CAST(json_extract_string(a, '$.agt_calls_inbound') AS BIGINT) AS agt_calls_inbound,
           TRY_CAST(json_extract_string(a, '$.agt_calls_outgoing') AS BIGINT) AS agt_calls_outgoing,
           TRY_CAST(json_extract_string(a, '$.agt_calls_total') AS BIGINT) AS agt_calls_total,
           json_extract_string(grp, '$.grp_name') AS group_name, json_extract_string(grp, '$.grp_id') AS group_id,
           TRY_CAST(json_extract_string(grp, '$.grp_agents_total') AS BIGINT) AS total_agents,
           TRY_CAST(json_extract_string(grp, '$.grp_stats[0].grp_calls_abandoned') AS BIGINT) AS grp_calls_abandoned,
           TRY_CAST(json_extract_string(grp, '$.grp_stats[0].grp_queue_calls') AS BIGINT) AS grp_queue_calls,
           TRY_CAST(json_extract_string(grp, '$.grp_stats[0].grp_queue_calls_total') AS BIGINT) AS grp_queue_calls_total,
           fetched_at AS inserted_date_time
    FROM ag
), d AS (
    SELECT *, CAST(inserted_date_time AS DATE) AS day,
           row_number() OVER (PARTITION BY agt_id, CAST(inserted_date_time AS DATE)
                              ORDER BY inserted_date_time DESC, snapshot_id DESC, agent_pos ASC) AS rn,
           count(DISTINCT snapshot_id) OVER (PARTITION BY agt_id, CAST(inserted_date_time AS DATE)) AS snapshots
    FROM agent_rows WHERE agt_id IS NOT NULL
)
SELECT agt_id, day, agt_name, agt_calls_answered AS calls_answered, agt_calls_inbound AS calls_inbound,
       agt_calls_outgoing AS calls_outgoing, agt_calls_total AS calls_total, CAST(snapshots AS BIGINT) AS snapshots
FROM d WHERE rn = 1
