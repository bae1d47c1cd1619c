SELECT sheet_row, nullif(trim(COLUMNS(* EXCLUDE (sheet_row)), ' '), '')
FROM statement_sheet
