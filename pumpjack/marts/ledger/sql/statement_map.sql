-- uses: live_sheet
WITH filled AS (
    SELECT * REPLACE (last_value(line IGNORE NULLS) OVER (ORDER BY sheet_row) AS line,
        last_value(report_header IGNORE NULLS) OVER (ORDER BY sheet_row) AS report_header)
    FROM live_sheet)
SELECT sheet_row, CASE WHEN regexp_full_match(line, '[+-]?\d+') THEN try_cast(line AS INT) END AS line_number,
    report_header, account,
    CASE WHEN account LIKE '%/%' THEN trim(split_part(account, '/', 1), ' ') END AS main_account,
    CASE WHEN account LIKE '%/%' THEN trim(split_part(account, '/', 2), ' ') END AS sub_account,
    key_sort, name, value_type, (logic = 'SUBTRACT') IS TRUE AS is_subtraction,
    regexp_matches(logic, '^(CALC|SUM)') IS TRUE AS is_calculated, contains(logic, 'HIDDEN ROW') IS TRUE AS is_hidden,
    CASE WHEN report_header ILIKE '%oil%' THEN 'OIL' WHEN report_header ILIKE '%gas%' THEN 'GAS'
        WHEN regexp_matches(report_header, '(?i)ngl|liquid') THEN 'NGL' WHEN report_header ILIKE '%boe%' THEN 'BOE'
        ELSE 'OTHER' END AS product,
    CASE value_type WHEN 'NET VALUE AMT' THEN 'DOLLARS'
        WHEN 'NET QTY AMT' THEN MAP {'OIL': 'BARRELS', 'GAS': 'MCF', 'NGL': 'GALLONS'}[product] END AS unit
FROM filled
WHERE (account IS NULL AND logic LIKE 'TITLE ONLY%') IS NOT TRUE
