-- uses: annual_values
SELECT reporter, year, if(indicator = 'MPRT-TRD-VL', 'import', 'export') AS flow,
       CASE WHEN regexp_matches(productcode, '^\d\d-\d\d_') THEN 'HS'
            WHEN regexp_full_match(productcode, 'UNCTAD-SoP\d') THEN 'SoP' ELSE 'Broad' END AS product_class,
       if(product_class = 'HS', string_split(productcode, '_')[2], productcode) AS product, obs_value
FROM annual_values
WHERE dataset = 'trade' AND partner = 'WLD' AND indicator IN ('MPRT-TRD-VL', 'XPRT-TRD-VL') AND product <> 'Total'
