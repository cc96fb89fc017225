SELECT * FROM ref_orders
