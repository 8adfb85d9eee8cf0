SELECT *, standard_price - unit_cost AS unit_markup FROM dim_products
