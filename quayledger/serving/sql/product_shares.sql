-- uses: world_products
WITH shares AS (
    SELECT *, obs_value / sum(obs_value) OVER class * 100 AS share_pct, sum(obs_value) OVER class AS total_value
    FROM world_products WHERE obs_value IS NOT NULL
    WINDOW class AS (PARTITION BY reporter, year, flow, product_class)
    QUALIFY total_value <> 0
)
SELECT * FROM shares WHERE share_pct >= 1.3
UNION ALL
SELECT reporter, year, flow, product_class, 'Others', sum(obs_value), sum(share_pct), max(total_value)
FROM shares WHERE share_pct < 1.3 GROUP BY ALL
