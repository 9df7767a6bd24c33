-- Batches of 200 lines in seq order.
SELECT seq, position, (position - 1) // 200 AS batch, CAST(position - ((position - 1) // 200) * 200 AS INTEGER) AS pos_in_batch
FROM (SELECT seq, row_number() OVER (ORDER BY seq) AS position FROM companies) t
