-- uses: monthly_text
SELECT *, coalesce(summary_lvl = 'DET' AND cty_code IS NOT NULL AND CASE geo_level
           WHEN 'hs' THEN dist_name <> 'TOTAL FOR ALL DISTRICTS'
           WHEN 'port' THEN port IS NOT NULL
           ELSE state_id <> '-' END, false) AS is_detail
FROM (
    SELECT table_name, flow, geo_level, whole_row, summary_lvl, cty_name, dist_name, place, description, unit_qy1,
           gen_qy1_mo_flag, state AS state_id, hts6, hts6::INT AS commodity, left(hts6, 2) AS chapter,
           year::INT AS year, month::INT AS month, make_date(year::INT, month::INT, 1) AS month_start,
           try_cast(regexp_extract(last_update, '^\d{4}-\d{2}-\d{2}$') AS DATE) AS released,
           try_cast(regexp_extract(COLUMNS('^(cty_code|district|port)$'), '^ *([+-]?\d+) *$', 1) AS INT) AS '\1',
           try_cast(regexp_extract(COLUMNS('^(value_..|quantity_mo|(?:air|ves|cnt)_..._mo)$'),
                                   '^ *([+-]?\d+(\.\d+)?([eE][+-]?\d+)?) *$', 1) AS DOUBLE) AS '\1'
    FROM monthly_text
)
