-- Per account: visit days, first and last visit, largest and mean gap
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
d AS (SELECT DISTINCT accountid, completeddate FROM w WHERE completeddate IS NOT NULL),
g AS (SELECT accountid, completeddate, completeddate - lag(completeddate) OVER (PARTITION BY accountid ORDER BY completeddate) AS gap FROM d)
SELECT accountid, CAST(count(*) AS BIGINT) AS visits, min(completeddate) AS first_visit, max(completeddate) AS last_visit,
       CAST(max(gap) AS INTEGER) AS max_gap_days,
       CASE WHEN count(*) > 1 THEN CAST(max(completeddate) - min(completeddate) AS DOUBLE) / (count(*) - 1) END AS mean_gap_days
FROM g GROUP BY accountid
