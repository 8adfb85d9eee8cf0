"""Small views for drilling down into a reported metric by order line, period, product and location.

They are short enough to be jobs themselves, so this package has no separate ``jobs`` module.
"""
