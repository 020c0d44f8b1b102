-- uses: staged_import_state, staged_export_state
SELECT request, row_number() OVER (PARTITION BY request ORDER BY
           import_year, import_month, a.state_id, a.cty_code, a.cty_name, i_commodity, i_commodity_sdesc, gen_val_mo,
           air_val_mo, air_wgt_mo, ves_val_mo, ves_wgt_mo, summary_lvl, comm_lvl) AS row_no,
       import_year AS year, import_month AS month, coalesce(state_id, '-') AS state_id,
       coalesce(cty_code::VARCHAR, '-') AS cty_code, coalesce(cty_name, '-') AS cty_name,
       i_commodity AS commodity, coalesce(i_commodity_sdesc, '-') AS description, gen_val_mo AS value_mo,
       air_val_mo, air_wgt_mo, ves_val_mo, ves_wgt_mo, summary_lvl, comm_lvl
FROM (
    SELECT 1 AS request, 10 AS size, 0 AS skip, * FROM staged_import_state
    UNION ALL SELECT 2, 100, 5, * FROM staged_import_state WHERE cty_name = 'CHINA' AND state_id = 'JZ'
    UNION ALL SELECT 3, 200, 40, * FROM staged_export_state WHERE export_year = 2025
) AS a
QUALIFY row_no BETWEEN skip + 1 AND skip + size
