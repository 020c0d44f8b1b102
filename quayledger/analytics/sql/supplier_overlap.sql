-- uses: import_rows
WITH amounts AS (
    SELECT year, cty_code, commodity, sum(value_mo) AS amount,
           sum(value_mo) / sum(sum(value_mo)) OVER (PARTITION BY year, cty_code) AS share
    FROM import_rows GROUP BY year, cty_code, commodity
)
SELECT year, own.cty_code, rival.cty_code AS rival_code, count(*) AS shared_commodities,
       sum(least(own.share, rival.share)) AS similarity, sum(least(own.amount, rival.amount)) AS contested_value
FROM amounts own JOIN amounts rival USING (year, commodity)
WHERE own.cty_code < rival.cty_code
GROUP BY ALL
