-- uses: district_detail
SELECT cty_code, district, commodity, year, month, released, value_mo AS gen_val_mo
FROM district_detail WHERE flow = 'import' AND district IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cty_code, district, commodity, year, month
                           ORDER BY released DESC NULLS LAST, value_mo DESC NULLS LAST) = 1
