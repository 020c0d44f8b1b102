-- uses: trade_rows
WITH totals AS (
    SELECT flow, year, left(hts6, digits) AS prefix, digits,
           sum(value_mo) AS total_value, count(DISTINCT cty_code) AS countries
    FROM (SELECT *, unnest([0, 2, 4, 6]) AS digits FROM trade_rows WHERE geo_level = 'hs') GROUP BY ALL
)
SELECT child.* EXCLUDE (prefix), if(child.digits = 0, 'ALL', child.prefix) AS code,
       child.total_value / parent.total_value AS share_of_parent
FROM totals child LEFT JOIN totals parent
  ON parent.flow = child.flow AND parent.year = child.year AND parent.digits = child.digits - 2
 AND starts_with(child.prefix, parent.prefix)
