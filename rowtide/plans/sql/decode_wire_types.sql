SELECT partition, "offset", after.id, after.customer_id, after.product_id, after.quantity,
       CASE WHEN regexp_full_match(after.total_price, '-?[0-9]+(\.[0-9]+)?')
            THEN try_cast(after.total_price AS DECIMAL(18, 2)) END AS total_price,
       after.status,
       CASE WHEN after.created_at BETWEEN -62135596800000 AND 253402300799999
            THEN make_timestamp(after.created_at * 1000) END AS created_at,
       CASE WHEN after.updated_at BETWEEN -62135596800000 AND 253402300799999
            THEN make_timestamp(after.updated_at * 1000) END AS updated_at,
       CASE WHEN after.delivery_date BETWEEN -719162 AND 2932896
            THEN DATE '1970-01-01' + after.delivery_date END AS delivery_date,
       (after.total_price IS NOT NULL AND total_price IS NULL)::INT
           + (after.created_at IS NOT NULL AND created_at IS NULL)::INT
           + (after.updated_at IS NOT NULL AND updated_at IS NULL)::INT
           + (after.delivery_date IS NOT NULL AND delivery_date IS NULL)::INT AS n_unconverted
FROM order_changes WHERE after IS NOT NULL
