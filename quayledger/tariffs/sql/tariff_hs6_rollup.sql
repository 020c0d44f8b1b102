-- uses: rollup_versions
SELECT * EXCLUDE (corrected) FROM rollup_versions WHERE NOT corrected
