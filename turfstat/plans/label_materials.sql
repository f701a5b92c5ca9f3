-- Service label per material row: lower-cased lookup labels, NULL when a key field is NULL
WITH lk AS (
    SELECT lower(rtrim(event)) AS k, min(service_type) AS label
    FROM event_service_mapping WHERE event IS NOT NULL GROUP BY 1
)
SELECT m.source_file, m.row_idx, m.wonumber, m.eventname, m.itemdescription,
       CASE WHEN m.wonumber IS NULL OR m.eventname IS NULL OR m.itemdescription IS NULL OR m.useunit IS NULL THEN NULL
            WHEN lk.k IS NOT NULL THEN lower(lk.label)
            WHEN lower(m.eventname) LIKE '%lawn%' THEN 'Lawn'
            WHEN lower(m.eventname) LIKE '%flowerbed%' THEN 'Flowerbed'
            WHEN lower(m.eventname) LIKE '%pest%' THEN 'Pest'
            WHEN lower(m.eventname) LIKE '%tree%' THEN 'Tree'
            ELSE 'other' END AS service
FROM material_lines m LEFT JOIN lk ON lower(rtrim(m.eventname)) = lk.k
