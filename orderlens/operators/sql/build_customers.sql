SELECT * FROM ref_customers
