-- Orders of the weekly exports whose service label the lookup or their rows leave ambiguous
WITH fits AS (
    SELECT lower(rtrim(event)) AS event_key, count(*) AS n,
           count(DISTINCT lower(rtrim(service_type))) + max(CASE WHEN service_type IS NULL THEN 1 ELSE 0 END) AS labels
    FROM event_service_mapping WHERE event IS NOT NULL GROUP BY 1
), routed AS (
    SELECT DISTINCT path, regexp_extract(path, '^fieldops/[^/]+/stwtfin/(.+)_[0-9]{4}-[0-9]{2}-[0-9]{2}\.xlsx$', 1) AS kind
    FROM landed_files
    WHERE regexp_full_match(path, 'fieldops/[^/]+/stwtfin/(complete_work_order|material_report)_[0-9]{4}-[0-9]{2}-[0-9]{2}\.xlsx')
      AND try_cast(substr(path, -15, 10) AS DATE) IS NOT NULL
), work AS (
    SELECT source_file, woheaderid, count(*) AS order_rows, sum(coalesce(n, 1)) AS candidates, max(coalesce(n, 1)) AS most
    FROM work_orders w LEFT JOIN fits ON lower(rtrim(w.eventname)) = event_key
    WHERE source_file IN (SELECT path FROM routed WHERE kind = 'complete_work_order')
    GROUP BY source_file, woheaderid
), materials AS (
    SELECT source_file, wonumber, count(*) AS order_rows,
           max(CASE WHEN wonumber IS NOT NULL AND eventname IS NOT NULL AND itemdescription IS NOT NULL AND useunit IS NOT NULL
                    THEN coalesce(labels, 1) ELSE 1 END) AS labels
    FROM material_lines m LEFT JOIN fits ON lower(rtrim(m.eventname)) = event_key
    WHERE source_file IN (SELECT path FROM routed WHERE kind = 'material_report')
    GROUP BY source_file, wonumber
)
SELECT 'work_orders' AS source_table, source_file, woheaderid AS order_number, order_rows, most > 1 AS lookup_conflict
FROM work WHERE candidates > 1
UNION ALL
SELECT 'material_lines', source_file, wonumber, order_rows, true FROM materials WHERE labels > 1
