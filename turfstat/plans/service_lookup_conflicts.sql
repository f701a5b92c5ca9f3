-- Event lookup keys carrying more than one service label
SELECT min(event) AS event, list_sort(list_distinct(list(service_type) FILTER (WHERE service_type IS NOT NULL))) AS labels,
       bool_or(service_type IS NULL) AS has_null, CAST(count(*) AS BIGINT) AS rows
FROM event_service_mapping WHERE event IS NOT NULL
GROUP BY lower(rtrim(event))
HAVING count(DISTINCT service_type) + CASE WHEN bool_or(service_type IS NULL) THEN 1 ELSE 0 END > 1
