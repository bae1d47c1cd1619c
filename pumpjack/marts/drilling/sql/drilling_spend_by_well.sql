-- uses: drilling_costs, golden_wells
SELECT eid, well_name, spend_category, sum(cost) AS total_cost, count(*) AS cost_lines,
    count(DISTINCT vendor_name) AS vendor_count
FROM drilling_costs LEFT JOIN golden_wells USING (eid)
GROUP BY ALL
