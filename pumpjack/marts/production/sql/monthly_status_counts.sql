-- uses: live_entries
WITH labels (label, pattern) AS (VALUES
    ('Producing', 'producing|active|completing|esp( - owned)?|flowing( - (casing|tubing))?|gas lift|producer|rod pump'),
    ('Shut In', 'shut[ -]in|inactive( (completed|injector|producer))?'), ('Injecting', 'inject(ing|or)'),
    ('Plugged & Abandoned', 'p & a|plugged (&|and) abandoned'), ('Temp Abandoned', 'ta|temp(orarily)? abandoned'),
    ('DUC', 'duc'), ('Drilled', 'drilled'), ('Permitted', 'permitted'), ('Planned', 'planned'), ('Sold', 'sold')),
held AS (
    SELECT month::DATE AS status_month, entry_type
    FROM (
        SELECT *, unnest(generate_series(date_trunc('month', dttm), DATE '2025-06-01', INTERVAL 1 MONTH)) AS month
        FROM live_entries WHERE kind = 'status' AND idrecparent IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY idrecparent, month ORDER BY dttm DESC, idrec DESC) = 1)
SELECT status_month, coalesce(label, entry_type) AS status, label IS NOT NULL AS is_mapped, count(*) AS completions
FROM held LEFT JOIN labels ON lower(entry_type) SIMILAR TO pattern
GROUP BY ALL
