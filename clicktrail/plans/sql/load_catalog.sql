SELECT item_id, pricelog2, product_name_tokens AS name_tokens FROM products
