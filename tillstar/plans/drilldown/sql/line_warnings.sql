SELECT order_line_key, sales_amount = 0 AS given_away,
       ship_date < order_date AS shipped_before_ordered,
       if(discount_pct BETWEEN 0 AND 1, discount_pct >= 0.30, NULL) AND profit_amount < 0
           AS discounted_into_loss
FROM fact_sales
