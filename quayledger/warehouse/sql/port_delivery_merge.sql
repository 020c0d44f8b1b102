-- uses: typed_rows, monthly_trade_ingest
WITH target AS (
    SELECT port, cty_code, commodity, year, month, max(value_mo) AS old_value, true AS was_stored
    FROM typed_rows WHERE is_detail AND table_name = 'export_port' GROUP BY ALL
), fetched AS (
    SELECT try_cast(regexp_extract(COLUMNS('^(place|cty_code|commodity|year|month)$'),
                                   '^ *([+-]?\d+) *$', 1) AS INT) AS '\1',
           try_cast(regexp_extract(value_mo, '^ *([+-]?\d+(\.\d+)?([eE][+-]?\d+)?) *$', 1) AS DOUBLE) AS value,
           response_id, row_no
    FROM monthly_trade_ingest WHERE flow = 'export' AND geo_level = 'port' AND summary_lvl = 'DET'
), delivery AS (
    SELECT place AS port, cty_code, commodity, year, month, value, true AS delivered
    FROM fetched JOIN monthly_responses USING (response_id)
    WHERE list_count([place, cty_code, commodity, year, month]) = 5
    QUALIFY row_number() OVER (PARTITION BY place, cty_code, commodity, year, month
                               ORDER BY fetched_at DESC, response_id DESC, row_no DESC) = 1
)
SELECT port, cty_code, commodity, year, month, old_value, if(delivered, value, old_value) AS new_value,
       CASE WHEN delivered IS NULL THEN 'kept' WHEN was_stored IS NULL THEN 'inserted'
            WHEN value IS NOT DISTINCT FROM old_value THEN 'same' ELSE 'updated' END AS action
FROM target FULL JOIN delivery USING (port, cty_code, commodity, year, month)
