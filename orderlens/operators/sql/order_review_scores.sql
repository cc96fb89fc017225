SELECT * FROM ref_reviews
