SELECT invoice_line_id, invoice_id,
       round(quantity * unit_price::DECIMAL(38, 2) * tax_rate * 0.01, 2)::DECIMAL(38, 2) AS expected_tax,
       tax_amount - expected_tax AS tax_difference,
       extended_price - quantity * unit_price::DECIMAL(38, 2) - tax_amount AS total_difference
FROM latest_invoice_lines
WHERE tax_difference <> 0 OR total_difference <> 0
