SELECT warehouse, count(*) AS skus, coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
    count(*) FILTER (quantity <= 0) AS short_skus
FROM final_stock
GROUP BY warehouse
