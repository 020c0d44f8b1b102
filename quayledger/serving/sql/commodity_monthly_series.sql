-- uses: typed_rows
SELECT commodity, month_start, sum(value_mo) AS total_val_mo
FROM typed_rows WHERE table_name = 'import_hs' AND cty_name = 'CHINA' AND dist_name <> 'TOTAL FOR ALL DISTRICTS'
GROUP BY ALL
