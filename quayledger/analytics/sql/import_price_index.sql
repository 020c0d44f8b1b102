-- uses: priced_imports
WITH items AS (
    SELECT chapter, (cty_code, commodity, unit_qy1) AS item, month_start,
           sum(value_mo) AS value, sum(value_mo) / sum(quantity_mo) AS price
    FROM priced_imports GROUP BY ALL
), matched AS (
    SELECT this.chapter, this.month_start, this.price / earlier.price AS ratio,
           (this.value / sum(this.value) OVER peers + earlier.value / sum(earlier.value) OVER peers) / 2 AS weight
    FROM items this JOIN items earlier
      ON earlier.item = this.item AND earlier.month_start = this.month_start - INTERVAL 1 MONTH
    WINDOW peers AS (PARTITION BY this.chapter, this.month_start)
), links AS (
    SELECT chapter, month_start, count(ratio) AS matched_items, coalesce(product(pow(ratio, weight)), 1) AS link
    FROM (SELECT DISTINCT chapter, month_start FROM items) LEFT JOIN matched USING (chapter, month_start)
    GROUP BY ALL
)
SELECT *, 100 * product(link) OVER (PARTITION BY chapter ORDER BY month_start) AS price_index FROM links
