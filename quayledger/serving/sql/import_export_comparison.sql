-- uses: product_shares
SELECT reporter, year, product, unnest(['Import Value', 'Export Value']) AS trade_type,
       unnest([coalesce(imports.obs_value, 0), coalesce(exports.obs_value, 0)]) AS trade_value
FROM (FROM product_shares WHERE product_class = 'HS' AND flow = 'import') AS imports
FULL JOIN (FROM product_shares WHERE product_class = 'HS' AND flow = 'export') AS exports
USING (reporter, year, product)
