SELECT row_number() OVER (ORDER BY count(*) DESC, country NULLS LAST) AS country_rank, country,
       count(*) AS n
FROM invoice_lines
WHERE customer_id IS NOT NULL
GROUP BY country
QUALIFY country_rank <= 5
