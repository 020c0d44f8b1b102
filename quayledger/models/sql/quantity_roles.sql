-- uses: import_rows
SELECT commodity, cty_code, district, month_start, unit_qy1, value_mo AS gen_val_mo,
       CASE WHEN gen_qy1_mo_flag = 'M' THEN 'missing' WHEN month = 6 THEN 'holdout' ELSE 'training' END AS kind,
       if(kind = 'missing', NULL, quantity_mo) AS actual_quantity
FROM import_rows WHERE unit_qy1 <> '-' AND (gen_qy1_mo_flag = 'M' OR quantity_mo > 0)
