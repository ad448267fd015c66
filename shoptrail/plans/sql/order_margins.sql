SELECT
    order_id,
    (price_usd - cogs_usd) / nullif(price_usd, 0) AS margin,
    price_usd / nullif(items_purchased, 0) AS price_per_item
FROM web_orders
