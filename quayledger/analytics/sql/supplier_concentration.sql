-- uses: import_rows
SELECT commodity, year, sum(value) AS total_value, count(*) AS suppliers, sum(share * share) AS hhi,
       first(cty_code ORDER BY value DESC, cty_code) AS top_cty_code, max(share) AS top_share,
       list_sum(max(share, 3)) AS top3_share
FROM (
    SELECT *, value / sum(value) OVER (PARTITION BY commodity, year) AS share
    FROM (SELECT commodity, year, cty_code, sum(value_mo) AS value FROM import_rows GROUP BY ALL)
)
GROUP BY ALL
