-- Per branch, week and service: work orders, dollars and share of the branch-week's dollars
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
per AS (
    SELECT lastupdateddate, split_part(source_file, '/', 2) AS branch, min(service) AS service,
           CAST(count(DISTINCT woheaderid) AS BIGINT) AS work_orders,
           CAST(coalesce(sum(CAST(completedamount AS DECIMAL(38,10))), 0) AS DECIMAL(16,2)) AS dollars
    FROM w GROUP BY lastupdateddate, split_part(source_file, '/', 2), lower(rtrim(service))
)
SELECT lastupdateddate, branch, service, work_orders, dollars,
       CASE WHEN sum(dollars) OVER (PARTITION BY lastupdateddate, branch) = 0 THEN NULL
            ELSE CAST(dollars AS DOUBLE) / CAST(sum(dollars) OVER (PARTITION BY lastupdateddate, branch) AS DOUBLE) END AS share
FROM per
