-- uses: import_rows
SELECT commodity, sum(if(cty_name = 'CHINA', value_mo, 0)) / sum(value_mo) AS target_share,
       max(supplier_value) / sum(value_mo) AS top_supplier_share,
       sum(coalesce(air_val_mo, 0)) / sum(value_mo) AS air_share,
       sum(coalesce(ves_val_mo, 0)) / sum(value_mo) AS vessel_share
FROM (SELECT *, sum(value_mo) OVER (PARTITION BY commodity, cty_code) AS supplier_value FROM import_rows)
GROUP BY commodity
