-- Weekly workbooks routed by their path: fieldops/<branch>/stwtfin/<kind>_<YYYY-MM-DD>.xlsx
WITH m AS (
    SELECT path,
           regexp_extract(path, '^fieldops/([^/]+)/stwtfin/', 1) AS branch,
           regexp_extract(path, '/stwtfin/(complete_work_order|material_report|work_hours)_', 1) AS kind,
           regexp_extract(path, '_([0-9]{4}-[0-9]{2}-[0-9]{2})\.xlsx$', 1) AS d
    FROM landed_files
    WHERE regexp_full_match(path, 'fieldops/[^/]+/stwtfin/(complete_work_order|material_report|work_hours)_[0-9]{4}-[0-9]{2}-[0-9]{2}\.xlsx')
)
SELECT path, branch, kind, CAST(try_strptime(d, '%Y-%m-%d') AS DATE) AS week_start,
       CAST(try_strptime(d, '%Y-%m-%d') AS DATE) + 6 AS week_end
FROM m
WHERE try_strptime(d, '%Y-%m-%d') IS NOT NULL
  AND strftime(try_strptime(d, '%Y-%m-%d'), '%Y-%m-%d') = d
