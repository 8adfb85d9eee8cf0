-- include plans/revenue/sql/monthly_revenue_growth.sql
