-- uses: tariff_timeline_build
SELECT try_cast(hts6 AS INT) AS commodity, month::DATE AS month_start, base_mfn_rate,
       effective_ad_val_rate * 100 AS percent_ad_val_rate
FROM tariff_timeline_build WHERE regexp_full_match(hts6, '\d{6}')
