-- uses: tariff_timeline_corrected
SELECT hts6, month::DATE AS month_start, base_mfn_rate, surcharge_rate, blanket_rate, effective_ad_val_rate AS rate
FROM tariff_timeline_corrected WHERE effective_ad_val_rate IS NOT NULL
