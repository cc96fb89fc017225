SELECT product_id, category FROM ref_product_category
