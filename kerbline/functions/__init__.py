"""Building blocks for Spark SQL expressions.

Unless their signatures say otherwise, these functions take and return SQL expression strings. This keeps
formulas and rule tables readable and allows them to be used inside SQL lambdas.
"""
