-- uses: district_detail
SELECT as_of, cty_code, month_start, count(*) AS row_count, sum(value_mo) AS total_value
FROM (
    SELECT * FROM (
        SELECT *, make_date(unnest([2023, 2024, 2025, 2026]), 12, 31) AS as_of
        FROM district_detail WHERE flow = 'import' AND district IS NOT NULL
    )
    WHERE coalesce(released <= as_of, true) AND month_start <= as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, cty_code, district, commodity, month_start
                               ORDER BY released DESC NULLS LAST, value_mo DESC NULLS LAST) = 1
)
GROUP BY ALL
