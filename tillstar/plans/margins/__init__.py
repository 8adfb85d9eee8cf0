"""Profitability analysis: category and product margins, discounts and market baskets."""
