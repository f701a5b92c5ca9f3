-- Recall visits with the latest earlier treatment of the account that they repeat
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
), visits AS (
    SELECT accountid, woheaderid, completeddate, service, lower(rtrim(service)) AS k, employeenumber,
           lower(eventname) LIKE 'recall%' AS recall
    FROM work WHERE completeddate IS NOT NULL AND eventname IS NOT NULL
), recalls AS (
    SELECT accountid, woheaderid, completeddate, min(service) AS service, k
    FROM visits WHERE recall GROUP BY accountid, woheaderid, completeddate, k
), candidates AS (
    SELECT r.*, t.completeddate AS treated_on, t.employeenumber, t.woheaderid AS treated_order,
           max(t.completeddate) OVER (PARTITION BY r.accountid, r.woheaderid, r.completeddate, r.k) AS latest
    FROM recalls r LEFT JOIN visits t
      ON NOT t.recall AND t.accountid = r.accountid AND t.completeddate < r.completeddate
     AND (r.k IS NULL OR r.k = 'other' OR t.k = r.k)
)
SELECT accountid, woheaderid, completeddate, service, latest AS treated_on,
       CAST(completeddate - latest AS INTEGER) AS days_since,
       coalesce(list_sort(list(DISTINCT employeenumber) FILTER (employeenumber IS NOT NULL)), []) AS employees,
       coalesce(list_sort(list(DISTINCT treated_order) FILTER (treated_order IS NOT NULL)), []) AS orders
FROM candidates WHERE treated_on IS NOT DISTINCT FROM latest
GROUP BY accountid, woheaderid, completeddate, service, k, latest
