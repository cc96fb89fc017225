SELECT 1.0 - avg(CAST(is_late AS INTEGER)) AS on_time_rate,
       avg(review_score) FILTER (WHERE NOT is_late) AS review_on_time,
       avg(review_score) FILTER (WHERE is_late) AS review_late,
       avg(estimated_days) AS avg_promised_days,
       avg(delivery_days) AS avg_actual_days,
       avg(estimated_days - delivery_days) AS avg_buffer_days
FROM ref_known
