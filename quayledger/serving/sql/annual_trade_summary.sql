-- uses: world_products
SELECT reporter, year,
       coalesce(sum(obs_value) FILTER (flow = 'import'), 0) AS import_total,
       coalesce(sum(obs_value) FILTER (flow = 'export'), 0) AS export_total,
       printf('$%.2fT', import_total / 1e9) AS import_label, printf('$%.2fT', export_total / 1e9) AS export_label
FROM world_products WHERE product_class = 'HS' GROUP BY reporter, year
