"""Expression builders shared by the operators. Each takes and returns Spark SQL expression strings.

Only column names, numbers, dates and fixed labels are interpolated into SQL. Terms and markets are passed as literals.
"""
