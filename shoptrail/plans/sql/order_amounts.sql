SELECT order_id, items_purchased AS units, price_usd AS revenue, cogs_usd AS cogs FROM web_orders
