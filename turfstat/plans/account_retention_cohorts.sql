-- Accounts by the month of their first visit, with those served and their dollars in each month since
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
    SELECT accountid, date_trunc('month', completeddate)::DATE AS month, sum(CAST(completedamount AS DECIMAL(28, 10))) AS dollars
    FROM work WHERE completeddate IS NOT NULL AND accountid IS NOT NULL GROUP BY ALL
), firsts AS (
    SELECT accountid, min(month) AS cohort FROM visits GROUP BY accountid
), grid AS (
    SELECT cohort, count(*) AS accounts,
           unnest(generate_series(cohort, (SELECT max(month) FROM visits), INTERVAL 1 MONTH))::DATE AS month
    FROM firsts GROUP BY cohort
)
SELECT g.cohort, g.month, CAST(date_diff('month', g.cohort, g.month) AS INTEGER) AS months_since, g.accounts,
       count(v.accountid) AS active, count(v.accountid) / g.accounts AS retention,
       CAST(coalesce(sum(v.dollars), 0) AS DECIMAL(16, 2)) AS dollars
FROM grid g JOIN firsts f ON f.cohort = g.cohort LEFT JOIN visits v ON v.accountid = f.accountid AND v.month = g.month
GROUP BY g.cohort, g.month, g.accounts
