SELECT * FROM ref_item_totals
