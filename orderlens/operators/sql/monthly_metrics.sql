SELECT * FROM ref_monthly
