-- uses: trade_rows, known_rates
SELECT port, month_start, sum(value_mo) AS import_value, sum(if(rate IS NULL, value_mo, 0)) AS unrated_value,
       sum(value_mo * coalesce(rate, 0)) AS duty
FROM trade_rows LEFT JOIN known_rates USING (hts6, month_start)
WHERE table_name = 'import_port' AND cty_name = 'CHINA' GROUP BY ALL
