WITH tallies AS (
    SELECT count(*) AS total_values,
           unnest(['invoice_no', 'stock_code', 'description', 'quantity', 'invoice_date',
                   'unit_price', 'customer_id', 'country']) AS column_name,
           unnest([count(invoiceno), count(stockcode), count(description), count(quantity),
                   count(invoicedate), count(unitprice), count(customerid), count(country)])
                       AS given,
           unnest([count(invoiceno), count(stockcode), count(description), count(typed_quantity),
                   count(typed_date), count(typed_price), count(customerid), count(country)])
                       AS kept,
           unnest([0, 0, 0, count(typed_quantity) FILTER (units <> trunc(units)), 0, 0,
                   count(*) FILTER (typed_customer <> customerid), 0]) AS altered_values
    FROM typed_export
)
SELECT column_name, total_values, total_values - given AS missing_values,
       given - kept AS unreadable_values, altered_values, kept - altered_values AS intact_values
FROM tallies
