-- uses: operating_statement_lines
SELECT right(well_code, 6) AS eid, journal_month,
    sum(if(category = 'Revenue', signed_gross_value, 0)) AS revenue,
    sum(if(category = 'Lease Operating Expenses', signed_gross_value, 0)) AS operating_expense,
    sum(if(category = 'Production & Ad Valorem Taxes', signed_gross_value, 0)) AS taxes,
    sum(signed_gross_value) AS net_income, count(*) AS line_count
FROM operating_statement_lines
WHERE location_type = 'Well' AND length(well_code) >= 6
GROUP BY ALL
