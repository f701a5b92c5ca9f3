-- Service label per work-order row: lookup hit (least non-NULL label per key), else keyword, else other
WITH lk AS (
    SELECT lower(rtrim(event)) AS k, min(service_type) AS label
    FROM event_service_mapping WHERE event IS NOT NULL GROUP BY 1
)
SELECT w.source_file, w.row_idx, w.woheaderid, w.eventname,
       CASE WHEN lk.k IS NOT NULL THEN lk.label
            WHEN lower(w.eventname) LIKE '%lawn%' THEN 'Lawn'
            WHEN lower(w.eventname) LIKE '%flowerbed%' THEN 'Flowerbed'
            WHEN lower(w.eventname) LIKE '%pest%' THEN 'Pest'
            WHEN lower(w.eventname) LIKE '%tree%' THEN 'Tree'
            ELSE 'other' END AS service
FROM work_orders w LEFT JOIN lk ON lower(rtrim(w.eventname)) = lk.k
