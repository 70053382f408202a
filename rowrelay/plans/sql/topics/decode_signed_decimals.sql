SELECT msg_offset, msg_partition, cost_scale, unscaled, unit_cost
FROM stock_costs
WHERE json_type(obj, '$.UNIT_COST') = 'OBJECT'
