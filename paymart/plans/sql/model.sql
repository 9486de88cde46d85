-- The model of staged rows in definitional form: keys, constraint rules,
-- first-wins dimensions, the fact, the five-way UNION ALL of product slots and
-- product ids numbered slot by slot in feed order.
keyed AS (
    SELECT
        *,
        coalesce(
            manufacturer_id,
            'MISSING-' || translate(manufacturer_name, 'abcdefghijklmnopqrstuvwxyz ', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ_'),
            'MISSING-MANUFACTURER'
        ) AS manufacturer_key,
        coalesce('CR-' || covered_recipient_profile_id, 'TH-' || teaching_hospital_id) AS recipient_key,
        (amount IS NULL OR amount < 0) AS amount_invalid,
        coalesce(number_of_payments < 0, false) AS count_invalid,
        coalesce(NOT (program_year BETWEEN 2013 AND 2030), false) AS year_invalid
    FROM staged
),
admitted AS (
    SELECT * FROM keyed WHERE NOT (amount_invalid OR count_invalid OR year_invalid)
),
manufacturer_dim AS (
    SELECT
        manufacturer_key AS manufacturer_id,
        coalesce(manufacturer_name, manufacturer_id, 'MISSING-MANUFACTURER') AS manufacturer_name,
        manufacturer_state,
        manufacturer_country
    FROM keyed
    QUALIFY row_number() OVER (PARTITION BY manufacturer_key ORDER BY source_file, feed_line) = 1
),
recipient_dim AS (
    SELECT
        recipient_key AS recipient_id,
        coalesce(covered_recipient_type, 'Unknown') AS recipient_type,
        covered_recipient_profile_id,
        covered_recipient_npi AS recipient_npi,
        teaching_hospital_id,
        teaching_hospital_ccn,
        CASE WHEN covered_recipient_profile_id IS NOT NULL
             THEN nullif(trim(coalesce(covered_recipient_first_name, '') || ' ' || coalesce(covered_recipient_last_name, '')), '')
             ELSE teaching_hospital_name END AS recipient_name,
        recipient_city,
        recipient_state,
        recipient_zip_code,
        recipient_country,
        covered_recipient_specialty_1 AS primary_specialty
    FROM keyed
    WHERE recipient_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY recipient_key ORDER BY source_file, feed_line) = 1
),
payment AS (
    SELECT
        record_id,
        manufacturer_key AS manufacturer_id,
        recipient_key AS recipient_id,
        amount AS payment_amount,
        date_of_payment AS payment_date,
        number_of_payments,
        program_year,
        payment_publication_date AS publication_date,
        nature_of_payment,
        form_of_payment,
        change_type,
        dispute_status,
        related_product_indicator
    FROM admitted
),
product AS (
    SELECT record_id, source_file, feed_line, CAST(1 AS INTEGER) AS product_number, product_name_1 AS product_name, product_category_1 AS product_category, covered_indicator_1 AS covered_indicator, product_type_1 AS product_type, ndc_1 AS ndc, pdi_1 AS pdi
    FROM admitted
    WHERE product_name_1 IS NOT NULL OR product_category_1 IS NOT NULL OR product_type_1 IS NOT NULL OR ndc_1 IS NOT NULL OR pdi_1 IS NOT NULL
    UNION ALL
    SELECT record_id, source_file, feed_line, CAST(2 AS INTEGER) AS product_number, product_name_2 AS product_name, product_category_2 AS product_category, covered_indicator_2 AS covered_indicator, product_type_2 AS product_type, ndc_2 AS ndc, pdi_2 AS pdi
    FROM admitted
    WHERE product_name_2 IS NOT NULL OR product_category_2 IS NOT NULL OR product_type_2 IS NOT NULL OR ndc_2 IS NOT NULL OR pdi_2 IS NOT NULL
    UNION ALL
    SELECT record_id, source_file, feed_line, CAST(3 AS INTEGER) AS product_number, product_name_3 AS product_name, product_category_3 AS product_category, covered_indicator_3 AS covered_indicator, product_type_3 AS product_type, ndc_3 AS ndc, pdi_3 AS pdi
    FROM admitted
    WHERE product_name_3 IS NOT NULL OR product_category_3 IS NOT NULL OR product_type_3 IS NOT NULL OR ndc_3 IS NOT NULL OR pdi_3 IS NOT NULL
    UNION ALL
    SELECT record_id, source_file, feed_line, CAST(4 AS INTEGER) AS product_number, product_name_4 AS product_name, product_category_4 AS product_category, covered_indicator_4 AS covered_indicator, product_type_4 AS product_type, ndc_4 AS ndc, pdi_4 AS pdi
    FROM admitted
    WHERE product_name_4 IS NOT NULL OR product_category_4 IS NOT NULL OR product_type_4 IS NOT NULL OR ndc_4 IS NOT NULL OR pdi_4 IS NOT NULL
    UNION ALL
    SELECT record_id, source_file, feed_line, CAST(5 AS INTEGER) AS product_number, product_name_5 AS product_name, product_category_5 AS product_category, covered_indicator_5 AS covered_indicator, product_type_5 AS product_type, ndc_5 AS ndc, pdi_5 AS pdi
    FROM admitted
    WHERE product_name_5 IS NOT NULL OR product_category_5 IS NOT NULL OR product_type_5 IS NOT NULL OR ndc_5 IS NOT NULL OR pdi_5 IS NOT NULL
),
payment_product AS (
    SELECT
        CAST(row_number() OVER (ORDER BY product_number, source_file, feed_line) AS BIGINT) AS payment_product_id,
        *
    FROM product
)
