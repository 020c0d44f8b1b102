-- uses: tariff_timeline_build
SELECT try_cast(regexp_extract(hts6, '^ *([+-]?\d+) *$', 1) AS INT) AS hts6, month AS date_tariff,
       base_mfn_rate, surcharge_rate, effective_ad_val_rate
FROM tariff_timeline_build
