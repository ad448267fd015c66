SELECT
    order_id,
    if(items_purchased = 1, price_usd, NULL) AS single_revenue,
    if(items_purchased > 1, price_usd, NULL) AS bulk_revenue
FROM web_orders
