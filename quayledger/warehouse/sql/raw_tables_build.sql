-- uses: monthly_text, annual_values, tariff_timeline_build
SELECT 'raw_' || name AS table_name, year, count(*) AS row_count,
       count(DISTINCT product) AS products, count(DISTINCT partner) AS partners
FROM (
    SELECT table_name, year::INT, hts6, cty_name FROM monthly_text
    UNION ALL
    SELECT 'annual_' || dataset, year, productcode, partner FROM annual_values WHERE dataset IN ('trade', 'tariff')
    UNION ALL
    SELECT 'tariff_timeline', year(month)::INT, hts6, NULL FROM tariff_timeline_build
) AS stored(name, year, product, partner)
GROUP BY ALL
