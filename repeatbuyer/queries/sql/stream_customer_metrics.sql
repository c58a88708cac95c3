SELECT * FROM int_customers
