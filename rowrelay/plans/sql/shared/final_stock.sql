SELECT sku, warehouse, quantity, unit_cost
FROM (SELECT * FROM stock_replica UNION ALL BY NAME SELECT * FROM stock_costs)
WHERE sku IS NOT NULL AND warehouse IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sku, warehouse ORDER BY msg_offset DESC, msg_partition DESC) = 1
    AND __deleted IS DISTINCT FROM 'true'
