-- uses: trade_rows
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY total_value DESC, cty_code)::INT AS rank_no,
           total_value / sum(total_value) OVER (PARTITION BY year) AS share
    FROM (
        SELECT year, cty_code, sum(if(flow = 'import', value_mo, 0)) AS import_value,
               sum(if(flow = 'export', value_mo, 0)) AS export_value, sum(value_mo) AS total_value
        FROM trade_rows WHERE geo_level = 'hs' GROUP BY ALL
    )
)
SELECT this.*, earlier.rank_no AS previous_rank
FROM ranked this LEFT JOIN ranked earlier ON earlier.cty_code = this.cty_code AND earlier.year = this.year - 1
WHERE this.rank_no <= 10
