-- uses: live_outside
SELECT DISTINCT ON (index_code, product_type, delivery_date) index_code, product_type, delivery_date, quoted_at, price,
    price * MAP {'Ethane': 0.314, 'Propane': 0.324, 'IsoButane': 0.044, 'Normal Butane': 0.142,
        'Natural Gasoline': 0.175}[product_type] AS ngl_component_price
FROM (
    SELECT record_id, price_quote.delivery_date, price_quote.quoted_at, price_quote.price,
        nullif(trim(price_quote.index_code, ' '), '') AS index_code,
        nullif(trim(price_quote.product_type, ' '), '') AS product_type
    FROM live_outside WHERE kind = 'price_quote')
WHERE delivery_date > DATE '2022-12-31'
ORDER BY quoted_at DESC NULLS LAST, record_id DESC
