SELECT * FROM ref_dominant
