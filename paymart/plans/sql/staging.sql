-- Staging of one load of each feed in feed_input, in definitional form.
-- ws: the 29 white-space characters that cleaning strips (Python's str.isspace set).
-- cleaned: every mapped column stripped, blank as NULL.
-- typed: numbers, integers and dates parsed by their strict grammars.
-- usable: rows with a record id and a parseable amount, with their quality flags.
-- staged: the first usable row per record id in feed order (source_file, feed_line).
ws AS (
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w
),
cleaned AS (
    SELECT
        f.src,
        f.source_file,
        f.feed_line,
        nullif(trim(f.record_id, ws.w), '') AS record_id,
        nullif(trim(f.change_type, ws.w), '') AS change_type,
        nullif(trim(f.covered_recipient_type, ws.w), '') AS covered_recipient_type,
        nullif(trim(f.teaching_hospital_id, ws.w), '') AS teaching_hospital_id,
        nullif(trim(f.teaching_hospital_ccn, ws.w), '') AS teaching_hospital_ccn,
        nullif(trim(f.teaching_hospital_name, ws.w), '') AS teaching_hospital_name,
        nullif(trim(f.covered_recipient_profile_id, ws.w), '') AS covered_recipient_profile_id,
        nullif(trim(f.covered_recipient_npi, ws.w), '') AS covered_recipient_npi,
        nullif(trim(f.covered_recipient_first_name, ws.w), '') AS covered_recipient_first_name,
        nullif(trim(f.covered_recipient_last_name, ws.w), '') AS covered_recipient_last_name,
        nullif(trim(f.recipient_city, ws.w), '') AS recipient_city,
        nullif(trim(f.recipient_state, ws.w), '') AS recipient_state,
        nullif(trim(f.recipient_zip_code, ws.w), '') AS recipient_zip_code,
        nullif(trim(f.recipient_country, ws.w), '') AS recipient_country,
        nullif(trim(f.covered_recipient_specialty_1, ws.w), '') AS covered_recipient_specialty_1,
        nullif(trim(f.covered_recipient_specialty_2, ws.w), '') AS covered_recipient_specialty_2,
        nullif(trim(f.payer_id, ws.w), '') AS manufacturer_id,
        nullif(trim(f.payer_name, ws.w), '') AS manufacturer_name,
        nullif(trim(f.payer_state, ws.w), '') AS manufacturer_state,
        nullif(trim(f.payer_country, ws.w), '') AS manufacturer_country,
        nullif(trim(f.total_amount_of_payment_usdollars, ws.w), '') AS amount_text,
        nullif(trim(f.date_of_payment, ws.w), '') AS payment_date_text,
        nullif(trim(f.number_of_payments_included, ws.w), '') AS count_text,
        nullif(trim(f.form_of_payment_or_transfer, ws.w), '') AS form_of_payment,
        nullif(trim(f.nature_of_payment_or_transfer, ws.w), '') AS nature_of_payment,
        nullif(trim(f.dispute_status_for_publication, ws.w), '') AS dispute_status,
        nullif(trim(f.related_product_indicator, ws.w), '') AS related_product_indicator,
        nullif(trim(f.program_year, ws.w), '') AS year_text,
        nullif(trim(f.payment_publication_date, ws.w), '') AS publication_date_text,
        nullif(trim(f.name_of_product_1, ws.w), '') AS product_name_1,
        nullif(trim(f.product_category_or_area_1, ws.w), '') AS product_category_1,
        nullif(trim(f.covered_or_noncovered_indicator_1, ws.w), '') AS covered_indicator_1,
        nullif(trim(f.indicate_product_type_1, ws.w), '') AS product_type_1,
        nullif(trim(f.associated_ndc_1, ws.w), '') AS ndc_1,
        nullif(trim(f.associated_pdi_1, ws.w), '') AS pdi_1,
        nullif(trim(f.name_of_product_2, ws.w), '') AS product_name_2,
        nullif(trim(f.product_category_or_area_2, ws.w), '') AS product_category_2,
        nullif(trim(f.covered_or_noncovered_indicator_2, ws.w), '') AS covered_indicator_2,
        nullif(trim(f.indicate_product_type_2, ws.w), '') AS product_type_2,
        nullif(trim(f.associated_ndc_2, ws.w), '') AS ndc_2,
        nullif(trim(f.associated_pdi_2, ws.w), '') AS pdi_2,
        nullif(trim(f.name_of_product_3, ws.w), '') AS product_name_3,
        nullif(trim(f.product_category_or_area_3, ws.w), '') AS product_category_3,
        nullif(trim(f.covered_or_noncovered_indicator_3, ws.w), '') AS covered_indicator_3,
        nullif(trim(f.indicate_product_type_3, ws.w), '') AS product_type_3,
        nullif(trim(f.associated_ndc_3, ws.w), '') AS ndc_3,
        nullif(trim(f.associated_pdi_3, ws.w), '') AS pdi_3,
        nullif(trim(f.name_of_product_4, ws.w), '') AS product_name_4,
        nullif(trim(f.product_category_or_area_4, ws.w), '') AS product_category_4,
        nullif(trim(f.covered_or_noncovered_indicator_4, ws.w), '') AS covered_indicator_4,
        nullif(trim(f.indicate_product_type_4, ws.w), '') AS product_type_4,
        nullif(trim(f.associated_ndc_4, ws.w), '') AS ndc_4,
        nullif(trim(f.associated_pdi_4, ws.w), '') AS pdi_4,
        nullif(trim(f.name_of_product_5, ws.w), '') AS product_name_5,
        nullif(trim(f.product_category_or_area_5, ws.w), '') AS product_category_5,
        nullif(trim(f.covered_or_noncovered_indicator_5, ws.w), '') AS covered_indicator_5,
        nullif(trim(f.indicate_product_type_5, ws.w), '') AS product_type_5,
        nullif(trim(f.associated_ndc_5, ws.w), '') AS ndc_5,
        nullif(trim(f.associated_pdi_5, ws.w), '') AS pdi_5
    FROM feed_input f, ws
),
numbers AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(amount_text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(try_cast(amount_text AS DOUBLE)) THEN try_cast(amount_text AS DOUBLE) END AS amount,
        CASE WHEN regexp_full_match(count_text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(try_cast(count_text AS DOUBLE)) THEN try_cast(count_text AS DOUBLE) END AS count_value,
        CASE WHEN regexp_full_match(year_text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(try_cast(year_text AS DOUBLE)) THEN try_cast(year_text AS DOUBLE) END AS year_value,
        CASE WHEN regexp_full_match(payment_date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             AND NOT suffix(payment_date_text, '/0000')
             THEN CAST(try_strptime(payment_date_text, '%m/%d/%Y') AS DATE) END AS date_of_payment,
        CASE WHEN regexp_full_match(publication_date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             AND NOT suffix(publication_date_text, '/0000')
             THEN CAST(try_strptime(publication_date_text, '%m/%d/%Y') AS DATE) END AS payment_publication_date,
        (product_name_1 IS NOT NULL OR product_category_1 IS NOT NULL OR product_type_1 IS NOT NULL OR ndc_1 IS NOT NULL OR pdi_1 IS NOT NULL OR product_name_2 IS NOT NULL OR product_category_2 IS NOT NULL OR product_type_2 IS NOT NULL OR ndc_2 IS NOT NULL OR pdi_2 IS NOT NULL OR product_name_3 IS NOT NULL OR product_category_3 IS NOT NULL OR product_type_3 IS NOT NULL OR ndc_3 IS NOT NULL OR pdi_3 IS NOT NULL OR product_name_4 IS NOT NULL OR product_category_4 IS NOT NULL OR product_type_4 IS NOT NULL OR ndc_4 IS NOT NULL OR pdi_4 IS NOT NULL OR product_name_5 IS NOT NULL OR product_category_5 IS NOT NULL OR product_type_5 IS NOT NULL OR ndc_5 IS NOT NULL OR pdi_5 IS NOT NULL) AS has_product
    FROM cleaned
),
typed AS (
    SELECT
        *,
        amount AS total_amount_of_payment_usdollars,
        CASE WHEN count_value >= -9223372036854775808.0 AND count_value < 9223372036854775808.0
             THEN CAST(trunc(count_value) AS BIGINT) END AS number_of_payments,
        CASE WHEN year_value >= -9223372036854775808.0 AND year_value < 9223372036854775808.0
             THEN CAST(trunc(year_value) AS BIGINT) END AS program_year
    FROM numbers
),
usable AS (
    SELECT
        *,
        nullif(concat_ws(',',
            CASE WHEN manufacturer_id IS NULL THEN 'missing_manufacturer_id' END,
            CASE WHEN covered_recipient_profile_id IS NULL AND teaching_hospital_id IS NULL
                 THEN 'unbuildable_recipient' END,
            CASE WHEN payment_date_text IS NOT NULL AND date_of_payment IS NULL
                 THEN 'unparsed_payment_date' END,
            CASE WHEN amount < 0 THEN 'negative_amount' END,
            CASE WHEN lower(related_product_indicator) = 'yes' AND NOT has_product
                 THEN 'product_indicator_without_product' END
        ), '') AS dq_flags
    FROM typed
    WHERE record_id IS NOT NULL AND amount IS NOT NULL
),
staged AS (
    SELECT *
    FROM usable
    QUALIFY row_number() OVER (PARTITION BY src, record_id ORDER BY source_file, feed_line) = 1
)
