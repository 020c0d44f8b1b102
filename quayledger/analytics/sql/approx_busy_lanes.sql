-- uses: typed_rows
SELECT cty_code, port, count(*) AS estimated_rows, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM typed_rows WHERE is_detail AND table_name = 'import_port' GROUP BY cty_code, port
QUALIFY estimated_rows * 1000 >= total_rows
