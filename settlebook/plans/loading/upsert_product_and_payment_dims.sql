SELECT 'product' AS dimension, product AS label, description AS attribute, false AS is_new FROM dim_product
UNION
SELECT 'payment', brand, payment_kind, false FROM dim_payment
UNION
SELECT 'product', product, product, true FROM loadable_details ANTI JOIN dim_product USING (product)
UNION
SELECT 'payment', brand, 'Normal', true FROM loadable_details ANTI JOIN dim_payment USING (brand)
