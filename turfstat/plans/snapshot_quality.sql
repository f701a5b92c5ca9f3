-- Data-quality report per stored call-centre response
WITH stored AS (
    SELECT snapshot_id, count(*) AS stored FROM call_snapshots GROUP BY snapshot_id
), u AS (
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
), q AS (
    SELECT p.snapshot_id, p.incoming_groups,
           CASE WHEN g.snapshot_id IS NULL THEN NULL
                ELSE CAST(coalesce(json_array_length(g.grp, '$.agents'), 0) AS BIGINT) END AS incoming_agents,
           CASE WHEN g.snapshot_id IS NULL THEN NULL
                ELSE coalesce(json_array_length(g.grp, '$.grp_stats'), 0) = 0 END AS empty_stats,
           CASE WHEN g.snapshot_id IS NULL THEN NULL
                ELSE CAST(coalesce(len(list_filter(
                    CASE WHEN json_type(g.grp, '$.agents') = 'ARRAY' THEN CAST(json_extract(g.grp, '$.agents[*]') AS JSON[]) END,
                    lambda a: NOT list_has_all(json_keys(a), ['agt_id', 'agt_name', 'agt_presence_usr', 'agt_presence_agt',
                        'agt_calls_answered', 'agt_calls_inbound', 'agt_calls_outgoing', 'agt_calls_total']))), 0) AS BIGINT) END AS missing_agent_keys
    FROM parsed p LEFT JOIN grp g ON p.snapshot_id = g.snapshot_id
)
SELECT u.snapshot_id, CAST(s.stored AS BIGINT) AS stored, u.status_code, q.snapshot_id IS NOT NULL AS usable,
       CAST(coalesce(q.incoming_groups, 0) AS BIGINT) AS incoming_groups, q.incoming_agents, q.empty_stats, q.missing_agent_keys
FROM u JOIN stored s ON u.snapshot_id = s.snapshot_id LEFT JOIN q ON u.snapshot_id = q.snapshot_id
