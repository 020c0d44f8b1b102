-- uses: typed_rows
SELECT flow, geo_level, month_start, cty_code, district, port, state_id, commodity,
       value_mo, air_val_mo, ves_val_mo, cnt_val_mo, quantity_mo, is_detail
FROM typed_rows
