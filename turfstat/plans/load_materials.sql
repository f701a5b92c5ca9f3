-- Material rows of routed material_report workbooks, stamped with the file's week and classified
WITH lk AS (
    SELECT lower(rtrim(event)) AS k, min(service_type) AS label
    FROM event_service_mapping WHERE event IS NOT NULL GROUP BY 1
), files AS (
    SELECT path, CAST(try_strptime(regexp_extract(path, '_([0-9]{4}-[0-9]{2}-[0-9]{2})\.xlsx$', 1), '%Y-%m-%d') AS DATE) AS week_start
    FROM landed_files
    WHERE regexp_full_match(path, 'fieldops/[^/]+/stwtfin/material_report_[0-9]{4}-[0-9]{2}-[0-9]{2}\.xlsx')
)
SELECT m.completeddate, m.routename, m.employee, m.accountnum, m.wonumber, m.name, m.eventname,
       m.itemdescription, m.materialquantity, m.useunit, f.week_start AS lastupdateddate,
       CASE WHEN m.wonumber IS NULL OR m.eventname IS NULL OR m.itemdescription IS NULL OR m.useunit IS NULL THEN NULL
            WHEN lk.k IS NOT NULL THEN lower(lk.label)
            WHEN lower(m.eventname) LIKE '%lawn%' THEN 'Lawn'
            WHEN lower(m.eventname) LIKE '%flowerbed%' THEN 'Flowerbed'
            WHEN lower(m.eventname) LIKE '%pest%' THEN 'Pest'
            WHEN lower(m.eventname) LIKE '%tree%' THEN 'Tree'
            ELSE 'other' END AS service,
       m.source_file, m.row_idx
FROM material_lines m
JOIN files f ON m.source_file = f.path AND f.week_start IS NOT NULL
LEFT JOIN lk ON lower(rtrim(m.eventname)) = lk.k
