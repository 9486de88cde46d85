-- uses: feed staging model
q AS (SELECT record_id, product_number, product_name, product_category, covered_indicator, product_type, ndc, pdi FROM product)
SELECT * FROM q
