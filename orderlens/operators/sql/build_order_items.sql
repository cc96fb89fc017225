SELECT * FROM ref_items
