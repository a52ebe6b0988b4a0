WITH trimmed AS (
    SELECT nullif(trim(COLUMNS(*), ' '), '') FROM date_dim
), dated AS (
    SELECT * REPLACE (CAST(CASE
        WHEN contains(date_key, '0000') THEN NULL
        WHEN regexp_full_match(date_key, '\d{4}-\d\d-\d\d') THEN try_strptime(date_key, '%Y-%m-%d')
        WHEN regexp_full_match(date_key, '\d\d-\d\d-\d{4}') THEN try_strptime(date_key, '%d-%m-%Y')
    END AS DATE) AS date_key)
    FROM trimmed
), typed AS (
    SELECT date_key,
           coalesce(day_of_week, dayname(date_key)) AS day_of_week,
           CASE WHEN regexp_full_match(week, '-?\d+') THEN TRY_CAST(week AS INTEGER) END AS week,
           coalesce(month, monthname(date_key)) AS month,
           CASE WHEN regexp_full_match(year, '-?\d+') THEN TRY_CAST(year AS INTEGER) END AS year,
           CASE WHEN upper(is_weekend) IN ('TRUE', '1', 'YES', 'Y') THEN true
                WHEN upper(is_weekend) IN ('FALSE', '0', 'NO', 'N') THEN false
                ELSE isodow(date_key) > 5 END AS is_weekend,
           coalesce(upper(is_holiday) IN ('TRUE', '1', 'YES', 'Y'), false) AS is_holiday,
           holiday_name
    FROM dated
)
SELECT *, concat_ws('; ',
    CASE WHEN date_key IS NULL THEN 'invalid or missing date_key' END,
    CASE WHEN year IS NULL THEN 'missing or non-integer year' END,
    CASE WHEN week IS NULL THEN 'missing or non-integer week' END,
    CASE WHEN week NOT BETWEEN 1 AND 53 THEN 'week out of range 1-53' END) AS _reject_reason
FROM typed
