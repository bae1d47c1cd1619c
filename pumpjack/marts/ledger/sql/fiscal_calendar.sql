-- uses: live_ledger
SELECT d::DATE AS calendar_date, year(d)::INT AS fiscal_year, quarter(d)::INT AS fiscal_quarter,
    month(d)::INT AS fiscal_month, dayofyear(d)::INT AS day_of_year, date_trunc('month', d)::DATE AS month_start,
    date_trunc('quarter', d)::DATE AS quarter_start, date_trunc('year', d)::DATE AS year_start,
    isodow(d) <= 5 AS is_weekday, count(gl_id) AS ledger_line_count
FROM range(DATE '2000-01-01', DATE '2030-12-31', INTERVAL 1 DAY) every_day (d)
LEFT JOIN live_ledger ON journal_date = d::DATE
GROUP BY d
