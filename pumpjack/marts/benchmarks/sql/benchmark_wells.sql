-- uses: live_wells
SELECT record_id,
    (completion_date - spud_date)::INT AS drilling_days,
    (2025 - year(completion_date))::INT AS vintage_years,
    CASE WHEN lateral_ft > 0 AND stages > 0 THEN lateral_ft / stages END AS ft_per_stage,
    CASE WHEN lateral_ft > 0 AND first_year_oil_bbl > 0 THEN first_year_oil_bbl / lateral_ft END AS oil_per_ft,
    CASE WHEN lateral_ft IS NULL THEN 'Unknown' WHEN lateral_ft < 0 THEN 'Other' WHEN lateral_ft = 0 THEN 'Vertical'
        WHEN lateral_ft <= 3000 THEN 'Short Lateral' WHEN lateral_ft <= 7500 THEN 'Medium Lateral'
        WHEN lateral_ft <= 12000 THEN 'Long Lateral' ELSE 'Extended Lateral' END AS lateral_class,
    100 - if(api_14 IS NULL, 15, 0) - if(latitude IS NULL OR longitude IS NULL, 10, 0)
        - if(operator_name IS NULL, 10, 0) - if(completion_date IS NULL, 15, 0) - if(lateral_ft < 0, 20, 0)
        - if(drilling_days < 0 OR drilling_days > 1000, 10, 0) - if(cumulative_boe < 0, 20, 0) AS quality_score
FROM live_wells
WHERE kind = 'third_party'
