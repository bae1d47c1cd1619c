-- uses: live_outside
SELECT record_id,
    left(nullif(trim(api_14, ' '), ''), 10) AS api_10,
    month AS production_month,
    CASE WHEN liquids_bbl > 0 AND producing_days > 0 THEN liquids_bbl / producing_days END AS liquids_per_day,
    CASE WHEN gas_mcf > 0 AND producing_days > 0 THEN gas_mcf / producing_days END AS gas_per_day,
    CASE WHEN gas_mcf > 0 AND liquids_bbl > 0 THEN gas_mcf / liquids_bbl END AS gas_mcf_per_bbl,
    CASE WHEN water_bbl > 0 AND liquids_bbl > 0 THEN water_bbl / (liquids_bbl + water_bbl) END AS water_cut,
    CASE WHEN flared_mcf > 0 AND gas_mcf > 0 THEN flared_mcf / gas_mcf END AS flared_share,
    100 - if(api_10 IS NULL, 15, 0) - if(month IS NULL, 20, 0) - if(producing_days > 0, 0, 15)
        - if(producing_days > 31, 10, 0) - if(gas_mcf < 0 OR liquids_bbl < 0, 15, 0) AS quality_score
FROM (SELECT record_id, peer_month.* FROM live_outside WHERE kind = 'peer_month')
