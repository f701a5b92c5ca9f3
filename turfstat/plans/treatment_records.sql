-- Product applied per order, account, item and unit, with the treated area of the work export
WITH work AS (
    WITH lk AS (
        SELECT lower(rtrim(event)) AS k, min(service_type) AS label
        FROM event_service_mapping WHERE event IS NOT NULL GROUP BY 1
    ), files AS (
        SELECT path, CAST(try_strptime(regexp_extract(path, '_([0-9]{4}-[0-9]{2}-[0-9]{2})\.xlsx$', 1), '%Y-%m-%d') AS DATE) AS week_start
        FROM landed_files
        WHERE regexp_full_match(path, 'fieldops/[^/]+/stwtfin/complete_work_order_[0-9]{4}-[0-9]{2}-[0-9]{2}\.xlsx')
    )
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
), materials AS (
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
), area AS (
    SELECT split_part(source_file, '/', 2) AS branch, lastupdateddate, woheaderid, accountid,
           max(CASE WHEN isfinite(measurement) THEN measurement END) AS sqft
    FROM work GROUP BY ALL
), applied AS (
    SELECT split_part(source_file, '/', 2) AS branch, lastupdateddate, completeddate, wonumber, accountnum,
           min(itemdescription) AS itemdescription, min(useunit) AS useunit,
           sum(CASE WHEN isfinite(materialquantity) THEN materialquantity END) AS quantity,
           coalesce(list_sort(list(DISTINCT employee) FILTER (employee IS NOT NULL)), []) AS employees
    FROM materials GROUP BY 1, 2, 3, 4, 5, lower(rtrim(itemdescription)), lower(rtrim(useunit))
)
SELECT a.*, sqft, CASE WHEN sqft <> 0 THEN 1000 * quantity / sqft END AS per_1000_sqft
FROM applied a LEFT JOIN area ON area.branch = a.branch AND area.lastupdateddate = a.lastupdateddate
                             AND woheaderid = wonumber AND accountid = accountnum
