-- uses: operating_statement_lines, live_ledger, account_classes, statement_map
SELECT company_code, if(location_type = 'Well' AND length(well_code) >= 6, right(well_code, 6), NULL) AS eid,
    journal_month, row_level, if(depth > 0, category, NULL) AS category,
    if(depth > 1, report_header, NULL) AS report_header, if(depth > 2, item, NULL) AS line_item,
    if(depth > 0, category_order, NULL) AS category_order, max(last_row) FILTER (depth > 1) AS sheet_order,
    count(*) AS line_count, sum(signed_gross_value) AS gross_value, sum(signed_net_value) AS net_value,
    sum(signed_gross_volume) FILTER (depth > 1) AS gross_volume, sum(signed_net_volume) FILTER (depth > 1) AS net_volume
FROM operating_statement_lines
JOIN live_ledger USING (gl_id)
JOIN account_classes USING (account_id)
JOIN (SELECT account AS code, max(name) AS item, max(sheet_row) AS last_row FROM statement_map GROUP BY 1) USING (code),
(VALUES ('total', 0), ('category', 1), ('header', 2), ('line', 3)) levels (row_level, depth)
GROUP BY ALL
