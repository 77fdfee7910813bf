-- with: ingest_windows
SELECT w.window_start, p.product_code, greatest(w.window_start, p.on_sale) AS segment_start,
       least(w.window_end, coalesce(p.valid_to, w.window_end)) AS segment_end
FROM (SELECT * FROM ingest_windows WHERE source = 'price') w
JOIN (SELECT product_code, on_sale, lead(on_sale) OVER (ORDER BY on_sale, product_code) AS valid_to FROM (
        SELECT product AS product_code, min(try_cast(part_from AS DATE)) AS on_sale FROM price_feed
        WHERE starts_with(product, 'AGILE') AND NOT contains(product, 'OUTGOING') GROUP BY product)) p
  ON p.on_sale < w.window_end AND coalesce(p.valid_to, DATE '9999-12-31') > w.window_start
WHERE greatest(w.window_start, p.on_sale) < least(w.window_end, coalesce(p.valid_to, w.window_end))
