-- The all-text export with null for missing values, beside the typed form of each column that has
-- one.
WITH present AS (
    SELECT CASE WHEN COLUMNS(*) NOT IN (
               '', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
               'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
           ) THEN COLUMNS(*) END
    FROM raw_lines
), numbers AS (
    SELECT *, '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$' AS number,
           TRY_CAST(regexp_extract(quantity, number, 1) AS DOUBLE) AS units,
           TRY_CAST(regexp_extract(unitprice, number, 1) AS DOUBLE) AS price
    FROM present
)
SELECT *, TRY_CAST(trunc(units) AS BIGINT) AS typed_quantity,
       CASE WHEN regexp_full_match(invoicedate, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(invoicedate, '%Y-%m-%d %H:%M:%S') END AS typed_date,
       CASE WHEN isfinite(price) THEN price END AS typed_price,
       regexp_replace(customerid, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS typed_customer
FROM numbers
