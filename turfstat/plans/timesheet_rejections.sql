-- Timesheet workbooks refused whole, with the reason
WITH files AS (
    SELECT path, CAST(try_strptime(regexp_extract(path, '_([0-9]{4}-[0-9]{2}-[0-9]{2})\.xlsx$', 1), '%Y-%m-%d') AS DATE) AS week_start
    FROM landed_files
    WHERE regexp_full_match(path, 'fieldops/[^/]+/stwtfin/work_hours_[0-9]{4}-[0-9]{2}-[0-9]{2}\.xlsx')
), g AS (
    SELECT c.source_file, c.row_idx, c.cells, f.week_start
    FROM timesheet_cells c JOIN files f ON c.source_file = f.path AND f.week_start IS NOT NULL
), per_file AS (
    SELECT source_file, max(row_idx) AS last_row,
           list_transform(any_value(cells) FILTER (WHERE row_idx = 3),
                          lambda x, i: CASE WHEN i IN (2, 4, 5) THEN NULL ELSE x END) AS header
    FROM g GROUP BY source_file
), pos AS (
    SELECT source_file, last_row,
           list_position(header, 'TUE') AS p_tue, list_position(header, 'WED') AS p_wed,
           list_position(header, 'THU') AS p_thu, list_position(header, 'FRI') AS p_fri,
           list_position(header, 'SAT') AS p_sat, list_position(header, 'REG') AS p_reg,
           list_position(header, 'OT1') AS p_ot1, list_position(header, 'OT2') AS p_ot2,
           list_position(header, 'OT3') AS p_ot3, list_position(header, 'UNPAID') AS p_unpaid,
           list_position(header, 'TOTAL') AS p_total
    FROM per_file
), cellv AS (
    SELECT g.source_file, g.row_idx, g.week_start,
           g.cells[1] AS code_t, g.cells[3] AS name_t,
           [g.cells[6], g.cells[7], g.cells[p.p_tue], g.cells[p.p_wed], g.cells[p.p_thu], g.cells[p.p_fri],
            g.cells[p.p_sat], g.cells[p.p_reg], g.cells[p.p_ot1], g.cells[p.p_ot2], g.cells[p.p_ot3],
            g.cells[p.p_unpaid], g.cells[p.p_total]] AS hours_t,
           (p.p_tue IS NULL OR p.p_wed IS NULL OR p.p_thu IS NULL OR p.p_fri IS NULL OR p.p_sat IS NULL
            OR p.p_reg IS NULL OR p.p_ot1 IS NULL OR p.p_ot2 IS NULL OR p.p_ot3 IS NULL OR p.p_unpaid IS NULL
            OR p.p_total IS NULL) AS lacks_label
    FROM g JOIN pos p ON g.source_file = p.source_file
    WHERE g.row_idx > 3 AND g.row_idx < p.last_row
), parsed AS (
    SELECT *,
           list_transform(hours_t, lambda t: CASE WHEN t IS NULL OR t = '' THEN 0.0 ELSE TRY_CAST(trim(t) AS DOUBLE) END) AS h,
           len(list_filter(hours_t, lambda t: t IS NOT NULL AND t <> ''
                 AND NOT regexp_full_match(trim(t), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))) AS bad_cells
    FROM cellv
), rejected AS (
    SELECT DISTINCT source_file FROM parsed WHERE bad_cells > 0 OR lacks_label
)
SELECT DISTINCT source_file, 'header lacks a required label' AS reason FROM parsed WHERE lacks_label
UNION ALL
SELECT source_file, 'hours text that is not a number in sheet row ' || CAST(min(row_idx) AS VARCHAR) AS reason
FROM parsed WHERE bad_cells > 0 GROUP BY source_file
