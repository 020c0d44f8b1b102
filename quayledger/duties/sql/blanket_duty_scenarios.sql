-- uses: estimated_duty
SELECT scenario, printf('%02d', commodity // 10000) AS chapter, month_start, sum(import_value) AS import_value,
       sum(base_duty + surcharge_duty + CASE
           WHEN scenario = 'none' THEN 0
           WHEN scenario = 'peak_holds' AND month_start >= '2025-06-01' THEN import_value * 1.25
           WHEN scenario = 'early_deal' AND month_start IN ('2025-04-01', '2025-05-01') THEN import_value * 0.30
           ELSE blanket_duty END) AS duty,
       duty / sum(import_value) AS weighted_rate
FROM (SELECT *, unnest(['actual', 'none', 'peak_holds', 'early_deal']) AS scenario FROM estimated_duty)
WHERE total_duty IS NOT NULL GROUP BY scenario, chapter, month_start
