-- Week-over-week change in dollars per day worked per employee and service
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
    SELECT employeenumber, lower(rtrim(service)) AS k, min(service) AS service, lastupdateddate,
           CAST(CAST(sum(CAST(completedamount AS DECIMAL(38,10))) AS DECIMAL(16,2)) * 100 AS HUGEINT) AS cents,
           count(DISTINCT completeddate) AS days
    FROM w GROUP BY employeenumber, lower(rtrim(service)), lastupdateddate
    HAVING count(DISTINCT completeddate) > 0
), r AS (
    SELECT employeenumber, k, service, lastupdateddate, CASE WHEN (days * 100) IS NULL OR (days * 100) = 0 OR (cents) IS NULL THEN NULL ELSE CAST(CAST(sign(cents) * sign(days * 100) * ((200 * abs(cents) + abs(days * 100)) // (2 * abs(days * 100))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) END AS dollar_per_day FROM per
)
SELECT employeenumber, service, lastupdateddate, dollar_per_day,
       lag(lastupdateddate) OVER (PARTITION BY employeenumber, k ORDER BY lastupdateddate) AS prev_week,
       lag(dollar_per_day) OVER (PARTITION BY employeenumber, k ORDER BY lastupdateddate) AS prev_dollar_per_day,
       CAST(dollar_per_day - lag(dollar_per_day) OVER (PARTITION BY employeenumber, k ORDER BY lastupdateddate) AS DECIMAL(16,2)) AS change
FROM r
