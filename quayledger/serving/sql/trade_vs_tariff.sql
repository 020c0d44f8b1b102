-- uses: commodity_monthly_series, commodity_tariff_series
SELECT commodity, month_start, total_val_mo, base_mfn_rate, percent_ad_val_rate,
       greatest(2, max(percent_ad_val_rate) OVER (PARTITION BY commodity)) AS axis_max
FROM commodity_monthly_series
FULL JOIN (
    SELECT * FROM commodity_tariff_series tariff
    WHERE month_start >= (SELECT min(month_start) FROM commodity_monthly_series WHERE commodity = tariff.commodity)
) USING (commodity, month_start)
