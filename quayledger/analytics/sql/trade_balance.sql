-- uses: trade_rows
SELECT *, export_value - import_value AS balance,
       sum(export_value - import_value)
           OVER (PARTITION BY cty_code, chapter, year(month_start) ORDER BY month_start) AS balance_ytd
FROM (
    SELECT cty_code, chapter, month_start, sum(if(flow = 'import', value_mo, 0)) AS import_value,
           sum(if(flow = 'export', value_mo, 0)) AS export_value
    FROM trade_rows WHERE geo_level = 'hs' GROUP BY ALL
)
