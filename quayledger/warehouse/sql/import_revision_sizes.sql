-- uses: district_detail
SELECT month_start, count(*) AS figures, count(*) FILTER (latest <> earliest) AS revised_figures,
       sum(earliest) AS first_value, sum(latest) AS latest_value,
       (latest_value - first_value) / nullif(first_value, 0) AS net_revision,
       sum(abs(latest - earliest)) / nullif(first_value, 0) AS absolute_revision
FROM (
    SELECT month_start, first(value_mo ORDER BY released, value_mo DESC) AS earliest,
           first(value_mo ORDER BY released DESC, value_mo DESC) AS latest
    FROM district_detail
    WHERE flow = 'import' AND district IS NOT NULL AND released IS NOT NULL AND value_mo IS NOT NULL
    GROUP BY cty_code, district, commodity, month_start
)
GROUP BY month_start
