-- uses: trade_rows
SELECT *, row_number() OVER (PARTITION BY flow, year ORDER BY total_value DESC, commodity)::INT AS rank_no,
       total_value / sum(total_value) OVER (PARTITION BY flow, year) AS share
FROM (
    SELECT flow, year, commodity, min(description) AS description, sum(value_mo) AS total_value
    FROM trade_rows WHERE geo_level = 'hs' GROUP BY ALL
)
QUALIFY rank_no <= 10
