SELECT primary_key, primary_key_alt, location, brand, order_status, gross_aov FROM clean_orders
