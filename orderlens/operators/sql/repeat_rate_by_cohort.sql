SELECT cohort_month, count(*) AS people, 100.0 * avg(CAST(is_repeat AS INTEGER)) AS repeat_pct
FROM ref_customers WHERE cohort_month BETWEEN DATE '2016-09-01' AND DATE '2018-08-31' GROUP BY cohort_month
