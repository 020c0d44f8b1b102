-- uses: trade_rows, known_rates
SELECT state_id, month_start, sum(value_mo) AS import_value,
       sum(if(cty_name = 'CHINA', value_mo, 0)) AS exposed_value,
       sum(if(cty_name = 'CHINA' AND rate IS NOT NULL, value_mo, 0)) AS rated_value,
       sum(if(cty_name = 'CHINA', value_mo * coalesce(rate, 0), 0)) AS duty,
       duty / nullif(rated_value, 0) AS weighted_rate, duty / import_value AS burden
FROM trade_rows LEFT JOIN known_rates USING (hts6, month_start)
WHERE table_name = 'import_state' GROUP BY state_id, month_start
