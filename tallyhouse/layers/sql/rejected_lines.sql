-- The rejected log without the time of the run.
-- uses: feed_typed_lines, silver_clean_feeds
SELECT *, CASE WHEN coalesce(unit_price, 0) <= 0 THEN 'Precio unitario menor o igual a cero'
               WHEN invoice_date IS NULL THEN 'Fecha no válida'
               ELSE 'Cliente no válido' END AS rejection_reason
FROM feed_typed_lines ANTI JOIN silver_clean_feeds USING (source_dataset, source_row)
