-- Daily traffic per plaza and payment code.
SELECT plaza_id, passage_time::DATE AS day, payment_code, count(*) AS passages,
    count(DISTINCT vehicle_number) AS vehicles, coalesce(sum(axles), 0)::BIGINT AS axles,
    count(DISTINCT upper(nullif(trim(vehicle_type, ' '), ''))) AS vehicle_types
FROM {{ typed_vehicle_rows }}
JOIN {{ typed_plaza_rows }} USING (delivery_id, line_no)
LEFT JOIN {{ payment_rows }} USING (delivery_id, line_no)
WHERE passage_time IS NOT NULL AND plaza_id IS NOT NULL
GROUP BY ALL
