-- Per branch and week: work orders without material lines and orphan material orders
WITH lk AS (
    SELECT lower(rtrim(event)) AS k, min(service_type) AS label
    FROM event_service_mapping WHERE event IS NOT NULL GROUP BY 1
), files AS (
    SELECT path, CAST(try_strptime(regexp_extract(path, '_([0-9]{4}-[0-9]{2}-[0-9]{2})\.xlsx$', 1), '%Y-%m-%d') AS DATE) AS week_start
    FROM landed_files
    WHERE regexp_full_match(path, 'fieldops/[^/]+/stwtfin/complete_work_order_[0-9]{4}-[0-9]{2}-[0-9]{2}\.xlsx')
),
w AS (
SELECT w.accountid, w.woheaderid, w.routename, w.description, w.eventname, w.completeddate, w.measurement,
       w.employeenumber, w.empfirstname, w.emplastname, w.completedamount, w.prodamount, w.emailaddress,
       f.week_start AS lastupdateddate,
       CASE WHEN lk.k IS NOT NULL THEN lk.label
            WHEN lower(w.eventname) LIKE '%lawn%' THEN 'Lawn'
            WHEN lower(w.eventname) LIKE '%flowerbed%' THEN 'Flowerbed'
            WHEN lower(w.eventname) LIKE '%pest%' THEN 'Pest'
            WHEN lower(w.eventname) LIKE '%tree%' THEN 'Tree'
            ELSE 'other' END AS service,
       w.source_file, w.row_idx
FROM work_orders w
JOIN files f ON w.source_file = f.path AND f.week_start IS NOT NULL
LEFT JOIN lk ON lower(rtrim(w.eventname)) = lk.k
),
lkm AS (
    SELECT lower(rtrim(event)) AS k, min(service_type) AS label
    FROM event_service_mapping WHERE event IS NOT NULL GROUP BY 1
), mfiles AS (
    SELECT path, CAST(try_strptime(regexp_extract(path, '_([0-9]{4}-[0-9]{2}-[0-9]{2})\.xlsx$', 1), '%Y-%m-%d') AS DATE) AS week_start
    FROM landed_files
    WHERE regexp_full_match(path, 'fieldops/[^/]+/stwtfin/material_report_[0-9]{4}-[0-9]{2}-[0-9]{2}\.xlsx')
),
m AS (
SELECT m.completeddate, m.routename, m.employee, m.accountnum, m.wonumber, m.name, m.eventname,
       m.itemdescription, m.materialquantity, m.useunit, f.week_start AS lastupdateddate,
       CASE WHEN m.wonumber IS NULL OR m.eventname IS NULL OR m.itemdescription IS NULL OR m.useunit IS NULL THEN NULL
            WHEN lkm.k IS NOT NULL THEN lower(lkm.label)
            WHEN lower(m.eventname) LIKE '%lawn%' THEN 'Lawn'
            WHEN lower(m.eventname) LIKE '%flowerbed%' THEN 'Flowerbed'
            WHEN lower(m.eventname) LIKE '%pest%' THEN 'Pest'
            WHEN lower(m.eventname) LIKE '%tree%' THEN 'Tree'
            ELSE 'other' END AS service,
       m.source_file, m.row_idx
FROM material_lines m
JOIN mfiles f ON m.source_file = f.path AND f.week_start IS NOT NULL
LEFT JOIN lkm ON lower(rtrim(m.eventname)) = lkm.k
),
wo AS (SELECT DISTINCT lastupdateddate, split_part(source_file, '/', 2) AS branch, woheaderid AS o FROM w WHERE woheaderid IS NOT NULL),
mo AS (SELECT lastupdateddate, split_part(source_file, '/', 2) AS branch, wonumber AS o, count(*) AS lines FROM m WHERE wonumber IS NOT NULL GROUP BY ALL),
keys AS (SELECT lastupdateddate, branch FROM wo UNION SELECT lastupdateddate, branch FROM mo)
SELECT k.lastupdateddate, k.branch,
       (SELECT CAST(count(*) AS BIGINT) FROM wo WHERE wo.lastupdateddate = k.lastupdateddate AND wo.branch = k.branch) AS work_orders,
       (SELECT CAST(count(*) AS BIGINT) FROM wo WHERE wo.lastupdateddate = k.lastupdateddate AND wo.branch = k.branch
          AND NOT EXISTS (SELECT 1 FROM mo WHERE mo.lastupdateddate = wo.lastupdateddate AND mo.branch = wo.branch AND mo.o = wo.o)) AS without_materials,
       (SELECT CAST(count(*) AS BIGINT) FROM mo WHERE mo.lastupdateddate = k.lastupdateddate AND mo.branch = k.branch
          AND NOT EXISTS (SELECT 1 FROM wo WHERE wo.lastupdateddate = mo.lastupdateddate AND wo.branch = mo.branch AND wo.o = mo.o)) AS orphan_orders,
       (SELECT CAST(coalesce(sum(lines), 0) AS BIGINT) FROM mo WHERE mo.lastupdateddate = k.lastupdateddate AND mo.branch = k.branch
          AND NOT EXISTS (SELECT 1 FROM wo WHERE wo.lastupdateddate = mo.lastupdateddate AND wo.branch = mo.branch AND wo.o = mo.o)) AS orphan_lines
FROM keys k
