-- uses: trade_rows
SELECT *, total_value / sum(total_value) OVER (PARTITION BY year, state_id) AS state_share,
       sum(total_value) OVER (PARTITION BY year, commodity) / sum(total_value) OVER (PARTITION BY year)
           AS national_share,
       state_share / national_share AS location_quotient
FROM (
    SELECT year, state_id, commodity, sum(value_mo) AS total_value
    FROM trade_rows WHERE table_name = 'export_state' GROUP BY ALL
)
