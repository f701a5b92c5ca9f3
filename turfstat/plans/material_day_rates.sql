-- Per week, employee token and service: mean application rate and chemical quantity per treatment day
WITH lkm AS (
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
mdr0 AS (
    SELECT lastupdateddate,
           min(CASE WHEN position(' ' IN employee) > 0 THEN substr(employee, 1, position(' ' IN employee) - 1) ELSE '' END) AS employee_token,
           min(service) AS service,
           sum(CASE WHEN lower(itemdescription) LIKE '%rate%' AND materialquantity IS NOT NULL
                    THEN CAST(CAST(materialquantity AS VARCHAR) AS DECIMAL(16,2)) END) AS rate_sum,
           count(CASE WHEN lower(itemdescription) LIKE '%rate%' AND materialquantity IS NOT NULL THEN 1 END) AS rate_n,
           coalesce(sum(CASE WHEN (lower(rtrim(service)) = 'lawn' AND lower(rtrim(itemdescription)) = 'fertilizer (46-0-0)') OR (lower(rtrim(service)) = 'pest' AND lower(rtrim(itemdescription)) = 'bifenthrin') OR (lower(rtrim(service)) = 'tree' AND lower(rtrim(itemdescription)) IN ('tengard/t&s', 'bayleton')) THEN materialquantity END), 0) AS qty,
           count(DISTINCT CASE WHEN (lower(rtrim(service)) = 'lawn' AND lower(rtrim(itemdescription)) = 'fertilizer (46-0-0)') OR (lower(rtrim(service)) = 'pest' AND lower(rtrim(itemdescription)) = 'bifenthrin') OR (lower(rtrim(service)) = 'tree' AND lower(rtrim(itemdescription)) IN ('tengard/t&s', 'bayleton')) OR (lower(rtrim(service)) = 'tree' AND lower(rtrim(itemdescription)) = 'carbaryl') THEN completeddate END) AS days
    FROM m
    WHERE service IS NOT NULL AND lower(rtrim(service)) <> 'flowerbed'
    GROUP BY lastupdateddate,
             lower(rtrim(CASE WHEN position(' ' IN employee) > 0 THEN substr(employee, 1, position(' ' IN employee) - 1) ELSE '' END)),
             lower(rtrim(service))
), mdr AS (
    SELECT lastupdateddate, employee_token, service,
           CASE WHEN rate_n = 0 THEN NULL
                WHEN CASE WHEN (rate_n * 100) IS NULL OR (rate_n * 100) = 0 OR (CAST((rate_sum) * 100 AS HUGEINT)) IS NULL THEN NULL ELSE CAST(CAST(sign(CAST((rate_sum) * 100 AS HUGEINT)) * sign(rate_n * 100) * ((200 * abs(CAST((rate_sum) * 100 AS HUGEINT)) + abs(rate_n * 100)) // (2 * abs(rate_n * 100))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) END = 0 THEN NULL
                ELSE CASE WHEN (rate_n * 100) IS NULL OR (rate_n * 100) = 0 OR (CAST((rate_sum) * 100 AS HUGEINT)) IS NULL THEN NULL ELSE CAST(CAST(sign(CAST((rate_sum) * 100 AS HUGEINT)) * sign(rate_n * 100) * ((200 * abs(CAST((rate_sum) * 100 AS HUGEINT)) + abs(rate_n * 100)) // (2 * abs(rate_n * 100))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) END END AS rate_per_day,
           CASE WHEN (days * 100) IS NULL OR (days * 100) = 0 OR (CAST((CAST(CAST(qty AS VARCHAR) AS DECIMAL(16,2))) * 100 AS HUGEINT)) IS NULL THEN NULL ELSE CAST(CAST(sign(CAST((CAST(CAST(qty AS VARCHAR) AS DECIMAL(16,2))) * 100 AS HUGEINT)) * sign(days * 100) * ((200 * abs(CAST((CAST(CAST(qty AS VARCHAR) AS DECIMAL(16,2))) * 100 AS HUGEINT)) + abs(days * 100)) // (2 * abs(days * 100))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) END AS gallon_per_day
    FROM mdr0
)
SELECT * FROM mdr
