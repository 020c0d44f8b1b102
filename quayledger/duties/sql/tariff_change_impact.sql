-- uses: import_rows, known_rates
WITH changes AS (
    SELECT this.hts6, this.month_start AS change_month, earlier.rate AS old_rate, this.rate AS new_rate
    FROM known_rates this JOIN known_rates earlier
      ON earlier.hts6 = this.hts6 AND earlier.month_start = this.month_start - INTERVAL 1 MONTH
    WHERE abs(this.rate - earlier.rate) > 1e-9 AND this.month_start BETWEEN '2020-04-01' AND '2025-10-01'
), around AS (
    SELECT *, month_start < change_month AS is_before, cty_name IS NOT DISTINCT FROM 'CHINA' AS is_target
    FROM changes JOIN import_rows USING (hts6) WHERE datediff('month', change_month, month_start) BETWEEN -3 AND 2
)
SELECT commodity, change_month, old_rate, new_rate,
       sum(if(is_target AND is_before, value_mo, 0)) AS target_before,
       sum(if(is_target AND NOT is_before, value_mo, 0)) AS target_after,
       sum(if(NOT is_target AND is_before, value_mo, 0)) AS other_before,
       sum(if(NOT is_target AND NOT is_before, value_mo, 0)) AS other_after,
       (target_after / nullif(target_before, 0)) / nullif(other_after / nullif(other_before, 0), 0) AS relative_change
FROM around GROUP BY commodity, change_month, old_rate, new_rate
